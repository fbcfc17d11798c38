"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator, which takes and returns DataFrames; ``jobs`` applies them to the
tables of a folder.
"""
