"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns. They read no other
columns, so extra columns may have any name. Nothing else in the library depends on this package.
"""
