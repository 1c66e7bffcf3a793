"""Operators that prepare a text corpus for training language models.

Each module implements one operator, which takes and returns DataFrames. ``queries`` applies them to a data folder.
Nothing else in the library depends on this package.
"""
