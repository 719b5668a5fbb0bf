"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general ``DataFrame`` interface and a
ready-made job over the ``documents`` table.
"""
