"""Text and embedding operators for preparing training data.

Each module holds one operator, a function from DataFrames to a DataFrame, and beside it the
job that applies the operator to a folder of tables (``documents``, ``pages``, ``embeddings``).
"""
