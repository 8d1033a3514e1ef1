"""Corpus preparation for language-model training data, as Spark jobs.

Each module holds one operator that takes and returns DataFrames:
quality and toxicity scores, language labels, near and line duplicates,
benchmark leaks, text rules, secrets, web archives and token encoding.
"""
