"""Replica storage: merged rows in hash buckets of the table's key.

How parts are stored, read and compacted is described in :mod:`tidemark.operators.buckets`.
The merge rule reduces them; it is idempotent, so even a batch stored twice is harmless.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidemark.operators.buckets import BucketedTable
from tidemark.operators.merge import MERGE_COLUMNS, merge
from tidemark.tables import TableSpec


def stored_schema(spec: TableSpec) -> T.StructType:
    fields = list(spec.schema.fields) + [
        T.StructField("cdc_changed", T.StringType()),
        T.StructField("cdc_time", T.TimestampType()),
        T.StructField("cdc_seq", T.LongType()),
        T.StructField("cdc_image_seq", T.LongType()),
    ]
    return T.StructType(fields)


class ReplicaStore(BucketedTable):
    """One replica table. Reads give one row per key, hidden deletes included."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        super().__init__(spark, root, stored_schema(spec), spec.key, lambda rows: merge(rows, spec))
        self.spec = spec


__all__ = ["ReplicaStore", "stored_schema", "MERGE_COLUMNS"]
