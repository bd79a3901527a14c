"""Operators that clean, deduplicate, profile and mix text corpora for language-model training.

Documents are DataFrames with ``doc_id`` (bigint) and ``text`` columns. Nothing else in the library
depends on this package.
"""
