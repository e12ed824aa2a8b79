"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and
a thin query function ``(spark, root) -> DataFrame`` that applies it to the
tables stored under ``root``. Nothing outside this package imports it.
"""
