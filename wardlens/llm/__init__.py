"""Prepare a text corpus for language-model training: filtering, deduplication, scoring, tokenization and packing.

This package depends on the library's shared helpers, but nothing else in the library imports it.
Operators that return one row per document return only the id and their output columns, which avoids name collisions
with other input columns. Operators that filter or edit documents preserve the input columns.
"""
