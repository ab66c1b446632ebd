"""Helpers for comparing Spark results with reference SQL and with hand-built rows."""

from __future__ import annotations

import datetime
import json

import duckdb
from pyspark.sql import Row

from tidemark.tables import CHANGE_RECORD_SCHEMA

SOURCE_TABLES = ["change_log", "shop_orders", "catalog_products", "order_lines", "order_exports", "captured_tables"]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> list:
    return sorted((norm(r) for r in df.collect()), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def sql_rows(con, sql: str) -> list:
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)


def record(topic, key, value, offset, partition=0, ts=None):
    """A raw change record; ``key`` and ``value`` are dicts (JSON-encoded), text or None."""

    def enc(x):
        if x is None:
            return None
        return bytearray((x if isinstance(x, str) else json.dumps(x)).encode("utf-8"))

    ts = ts or datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    return (enc(key), enc(value), topic, partition, offset, ts, 0)


def records_df(spark, recs):
    return spark.createDataFrame(recs, CHANGE_RECORD_SCHEMA)


def counted(df):
    """``df``, and a counter of how many of its rows are computed, repeats included."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), seen
