"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames and a
thin job that applies it to the corpus tables of a data folder.  Nothing else
in the library imports this package.
"""
