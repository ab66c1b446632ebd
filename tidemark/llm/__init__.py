"""Operators that prepare text corpora for training: deduplication, secret scans, language
identification, sharding, mixing, packing, chat formatting and vector search.

Each module holds one operator with its own general interface and a job of
``(spark, source_dir)`` that applies it to a whole table.
"""
