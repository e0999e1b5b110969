"""Prepare a corpus of documents for training language models: extract, filter, deduplicate, count and pack.

Operators take a DataFrame with ``doc_id`` and ``text``. See :mod:`flowatlas.llm.documents` for how they
handle nulls, duplicate rows and extra columns.
"""
