"""DataFrame transforms, each taking and returning lazy DataFrames.

``cleaning`` (aliases, stripping, NULL labels, latest row per key), ``quality``
(counts and audits), ``aggregates`` (grouped totals), ``rowwise`` (filters and
derived columns), ``ranking`` (top-k, ranks, peaks), ``timeseries``
(previous-row changes, ratios, rolling means), ``reconcile`` (two-source
comparison) and ``charts`` (tables behind the report's charts).
"""
