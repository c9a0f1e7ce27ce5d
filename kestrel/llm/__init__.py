"""Operators that prepare text corpora for training language models.

Each module holds one operator with DataFrames in and out; ``jobs`` applies
them to the tables of a folder and derives per-document digests.
"""
