"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and returns a DataFrame. Nothing else in the library depends on this package.
"""
