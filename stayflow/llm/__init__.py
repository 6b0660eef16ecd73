"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and the
named query that applies it to a whole table folder with standard parameters.
"""
