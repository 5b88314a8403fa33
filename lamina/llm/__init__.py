"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames and one job over a folder of
tables (``documents``, ``labels``, ``benchmark``, ``embeddings``).
"""
