"""Operators that prepare text and embedding corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to whole tables.
"""
