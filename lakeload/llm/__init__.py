"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a function ``(spark, source_dir)``
that applies it to a folder of Parquet tables (``documents``, ``labels``,
``conversations``, ``embeddings``).
"""
