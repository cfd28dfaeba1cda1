"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with an id and a text column and returns a DataFrame; see
the module docstrings for the method, the result and how odd rows are treated.
"""
