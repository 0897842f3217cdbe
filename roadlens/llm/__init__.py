"""Operators that prepare text collections for training language models.

Each module holds one operator over DataFrames and, at its end, the query that applies it
to a whole table of ``source_dir``. Nothing outside this package depends on it.
"""
