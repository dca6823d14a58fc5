"""Preparing text corpora for training language models, on Spark.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of corpus tables (``documents``, ``pages``, ``embeddings``, ``labels``).
"""
