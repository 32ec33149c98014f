"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Any value may be null,
rows may be duplicated, and additional columns may have any name. A *word* is a run of characters other than ASCII
whitespace. Nothing else in the library depends on this package.
"""
