"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a table folder.
They work on documents (``doc_id``, ``text``), web pages (``page_id``, ``url``,
``html``), benchmark items and labels.
"""
