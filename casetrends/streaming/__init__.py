"""Structured Streaming jobs (``jobs``) and change-set totals (``totals``)."""
