"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames and the query that applies it to
a folder of tables (``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels``).  Nothing else in the library imports this package.
"""
