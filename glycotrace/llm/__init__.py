"""Operators that turn a text corpus into training data for language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
