"""Operators that turn raw text into training data for language models.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` column and any other columns. Unless
documented otherwise, an operator returns one row per input row, passes the other columns through, and
overwrites any that share a name with one of its output columns.

Nothing else in the library depends on this package.
"""
