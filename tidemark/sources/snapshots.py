"""Snapshot sources: whole source tables read in parallel with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns, cast to the declared types. Undeclared fields start as null."""
    return df.select(*[(F.lit(None) if f.name == spec.others else F.col(f.name)).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_parquet_snapshot(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A snapshot stored as Parquet; the scan is split by file blocks."""
    return conform(spark.read.parquet(path), spec)


def jdbc_snapshot_scan(
    spark: SparkSession,
    url: str,
    table: str,
    spec: TableSpec,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole relational table over JDBC, split into key ranges.

    The key bounds come from one small ``min``/``max`` query, so the scan runs as
    ``num_partitions`` parallel range reads instead of one task. Timestamps without zone
    are read as ``timestamp_ntz``.
    """
    props = dict(properties or {})
    # Quoted so that case-sensitive column names (as Spark's JDBC writer creates) resolve.
    bounds_query = f'(SELECT MIN("{spec.key}") AS lo, MAX("{spec.key}") AS hi FROM {table}) b'
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, dbtable=bounds_query, **props)
        .load()
        .collect()[0]
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, preferTimestampNTZ="true", **props)
    lo, hi = bounds[0], bounds[1]
    if lo is not None:
        lo, hi = int(lo), int(hi)
        reader = reader.options(
            partitionColumn=spec.key,
            lowerBound=str(lo),
            upperBound=str(hi + 1),
            numPartitions=str(max(1, min(num_partitions, hi - lo + 1))),
        )
    return conform(reader.load(), spec)
