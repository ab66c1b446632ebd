"""Streaming jobs over the shop's change log: per-table replication, bootstrap then
stream, one stream per captured table, restart after a crash, batch reports,
deduplication, windowed monitoring counts and stream-static enrichment.

Offline, the change log is a folder (or file) of Parquet records read as a file stream;
the same frames come from ``kafka_change_stream`` on a broker. Streams run with
``availableNow`` to drain what is there and stop; the processing-time trigger keeps
them running.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import decode_changes, decode_payload, epoch_millis, json_object, with_parsed
from tidemark.operators.merge import replica_view, snapshot_rows
from tidemark.plans.monitoring import _HEAD_SCHEMA, _HEAD_SQL
from tidemark.plans.replica_sql import ALL_REPLICAS_CTE, events_cte, replica_cte
from tidemark.plans.shop import CHANGE_LOG_TABLE, REPLICATED, ShopData
from tidemark.sources.changelog import for_topics, stage_change_log, stream_change_log
from tidemark.streaming.replication import (
    ReplicationTarget,
    await_all,
    read_reports,
    start_on_disk,
    start_replication,
)
from tidemark.tables import ORDER_DETAILS, ORDERS, PRODUCTS, RECORD_ID, TABLES, TableSpec
from tidemark.workspace import new_work_dir


def _log_stream(spark: SparkSession, shop: ShopData, max_files: int | None = None) -> DataFrame:
    return stream_change_log(spark, shop.path(CHANGE_LOG_TABLE), max_files)


def load_once(target: ReplicationTarget, shop: ShopData) -> None:
    """Store the snapshot as the replica's base, unless an earlier run on this root did.

    A replica that exists already holds changes that its stream's checkpoint counts as done.
    """
    if not target.store.exists():
        target.store.create(snapshot_rows(shop.snapshot(target.spec), target.spec))


def replicate_table(spark: SparkSession, source_dir: str, spec: TableSpec, root: str | None = None) -> ReplicationTarget:
    """Load a table's snapshot into its replica, then drain its change stream on top.

    A second run on the same ``root`` goes on from the stream's checkpoint.
    """
    shop = ShopData(spark, source_dir)
    target = ReplicationTarget.under(spark, root or new_work_dir(spark, f"replicate-{spec.name}"), spec)
    load_once(target, shop)
    q = start_replication(_log_stream(spark, shop), target)
    await_all(spark, [q])
    return target


def replicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return replica_view(replicate_table(spark, source_dir, ORDERS).store.read(), ORDERS)


def replicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return replica_view(replicate_table(spark, source_dir, PRODUCTS).store.read(), PRODUCTS)


def replicate_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return replica_view(replicate_table(spark, source_dir, ORDER_DETAILS).store.read(), ORDER_DETAILS)


def _state_counts(targets: list[ReplicationTarget]) -> DataFrame:
    frames = [
        replica_view(t.store.read(), t.spec)
        .groupBy("cdc_changed")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t.spec.name).alias("table_name"), "cdc_changed", "rows")
        for t in targets
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def bootstrap_then_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load all three snapshots, then replay every table's stream from its first record.

    The snapshots are stored before any stream starts; the three streams then run
    together in one session, each with its own checkpoint and quarantine. A second run on
    the same ``root`` goes on from there.
    """
    shop = ShopData(spark, source_dir)
    root = root or new_work_dir(spark, "bootstrap")
    targets = [ReplicationTarget.under(spark, root, spec) for spec in REPLICATED]
    for t in targets:
        load_once(t, shop)
    queries = [start_replication(_log_stream(spark, shop), t) for t in targets]
    await_all(spark, queries)
    return _state_counts(targets)


def multi_table_streams(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One stream per keyed captured table, each from an empty replica; any failure fails.

    A captured table that has no declared columns is an error. A second run on the same
    ``root`` goes on from the streams' checkpoints.
    """
    shop = ShopData(spark, source_dir)
    captured = shop.captured_tables().filter(F.col("key_column").isNotNull()).select("table_name", "key_column")
    # The capture list is configuration (one row per table), read to start the streams.
    names = [r["table_name"] for r in captured.collect()]
    if unknown := sorted(set(names) - set(TABLES)):
        raise ValueError(f"captured tables without declared columns: {', '.join(unknown)}")
    root = root or new_work_dir(spark, "multi-table")
    targets = [ReplicationTarget.under(spark, root, TABLES[n]) for n in names]
    for t in targets:
        if not t.store.exists():
            t.store.create_empty()
    queries = [start_replication(_log_stream(spark, shop), t) for t in targets]
    await_all(spark, queries)
    frames = []
    for t in targets:
        rep = replica_view(t.store.read(), t.spec)
        deleted = F.col("cdc_changed").eqNullSafe("deleted")
        frames.append(
            rep.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(~deleted, 1)).alias("live_rows"),
                F.count(F.when(deleted, 1)).alias("deleted_rows"),
            ).select(F.lit(t.spec.name).alias("table_name"), "rows", "live_rows", "deleted_rows")
        )
    if not frames:
        return spark.createDataFrame([], "table_name string, rows bigint, live_rows bigint, deleted_rows bigint")
    return reduce(lambda a, b: a.unionByName(b), frames)


_STOPPED = "stopped after writing batch"


class _Interrupted(RuntimeError):
    """Raised inside a batch to stop a stream after its write, before its commit."""


def checkpoint_resume(
    spark: SparkSession, source_dir: str, files: int = 8, stop_after_batch: int = 2
) -> DataFrame:
    """Replicate orders in bounded micro-batches, crash after a batch's replica write but
    before its commit, restart from the checkpoint and drain; return the replica.

    The orders records are first staged as ``files`` offset-ordered files so that one
    file per trigger gives bounded, ordered batches.
    """
    shop = ShopData(spark, source_dir)
    root = new_work_dir(spark, "resume")
    staged = f"{root}/records"
    stage_change_log(for_topics(shop.change_log(), [ORDERS.topic]), staged, files)
    target = ReplicationTarget.under(spark, root, ORDERS)
    target.store.create(snapshot_rows(shop.snapshot(ORDERS), ORDERS))

    def crash(batch_id: int) -> None:
        if batch_id == stop_after_batch:
            raise _Interrupted(f"{_STOPPED} {batch_id}")

    first = start_replication(stream_change_log(spark, staged, 1), target, on_batch=crash)
    try:
        await_all(spark, [first])
    except Exception as stop:
        if _STOPPED not in str(stop):  # else the planned stop; the batch was written but not committed
            raise
    second = start_replication(stream_change_log(spark, staged, 1), target)
    await_all(spark, [second])
    return replica_view(target.store.read(), ORDERS)


def batch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-batch change-kind counts of the three table streams, summed over the stream.

    Records repeated across batches are dropped by a keyed deduplication state, so each
    record is counted once. Per-batch rows (with sample keys) stay in each table's
    report folder.
    """
    shop = ShopData(spark, source_dir)
    root = new_work_dir(spark, "batch-report")
    targets = [ReplicationTarget.under(spark, root, spec) for spec in REPLICATED]
    for t in targets:
        if not t.store.exists():
            t.store.create_empty()
    queries = [start_replication(_log_stream(spark, shop), t, dedup_records=True, write_reports=True) for t in targets]
    await_all(spark, queries)
    reports = reduce(lambda a, b: a.unionByName(b), [read_reports(spark, t) for t in targets])
    return reports.groupBy("table_name", "kind").agg(F.sum("events").cast("bigint").alias("events"))


def dedup_change_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change stream with each broker record kept once, written to a table."""
    shop = ShopData(spark, source_dir)
    root = new_work_dir(spark, "dedup")
    out = f"{root}/records"
    writer = (
        _log_stream(spark, shop)
        .dropDuplicates(RECORD_ID)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
    )
    await_all(spark, [start_on_disk(spark, writer)])
    return spark.read.schema(_log_stream(spark, shop).schema).parquet(out)


def windowed_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events per topic, op and UTC hour, kept exact for late records.

    The aggregation keeps its windows in state with no watermark, so a record is never
    dropped for being late; the window count is bounded by topics x ops x hours. The
    complete result is rewritten after every batch.
    """
    shop = ShopData(spark, source_dir)
    root = new_work_dir(spark, "windowed-counts")
    out = f"{root}/counts"
    stream = _log_stream(spark, shop).dropDuplicates(RECORD_ID)
    head = with_parsed(
        stream, json_object(decode_payload(F.col("value")), _HEAD_SCHEMA), "_h"
    ).select("topic", F.col("_h.op").alias("op"), epoch_millis(F.col("_h.ts_ms")).alias("ts_ms"))
    head = head.filter(F.col("op").isNotNull() & F.col("ts_ms").isNotNull())
    counts = head.groupBy(
        "topic", "op", F.window(F.timestamp_millis("ts_ms"), "1 hour").start.alias("window_start")
    ).agg(F.count(F.lit(1)).alias("records"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
    )
    await_all(spark, [start_on_disk(spark, writer)])
    return spark.read.parquet(out)


def enrich_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line changes joined in flight with product attributes (stream-static join)."""
    shop = ShopData(spark, source_dir)
    root = new_work_dir(spark, "enrich")
    out = f"{root}/lines"
    stream = _log_stream(spark, shop).filter(F.col("topic") == ORDER_DETAILS.topic).dropDuplicates(RECORD_ID)
    events = decode_changes(stream, ORDER_DETAILS).filter(
        F.col("reason").isNull() & F.col("op").isin("c", "u")
    )
    products = shop.snapshot(PRODUCTS).select(
        "product_id", F.col("name").alias("product_name"), F.col("price").alias("product_price")
    )
    enriched = events.join(products, "product_id", "left").select(
        "partition",
        "offset",
        "cdc_changed",
        "order_detail_id",
        "order_id",
        "product_id",
        "quantity",
        "product_name",
        "product_price",
    )
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
    )
    await_all(spark, [start_on_disk(spark, writer)])
    return spark.read.parquet(out)


BOOTSTRAP_THEN_STREAM_SQL = f"""WITH {ALL_REPLICAS_CTE}
SELECT 'products' AS table_name, cdc_changed, count(*) AS rows FROM products_replica GROUP BY 2
UNION ALL SELECT 'orders', cdc_changed, count(*) FROM orders_replica GROUP BY 2
UNION ALL SELECT 'order_details', cdc_changed, count(*) FROM order_details_replica GROUP BY 2"""

MULTI_TABLE_STREAMS_SQL = "WITH " + ",\n".join(replica_cte(s, with_snapshot=False) for s in REPLICATED) + """
SELECT 'products' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cdc_changed IS DISTINCT FROM 'deleted') AS live_rows,
       count(*) FILTER (WHERE cdc_changed = 'deleted') AS deleted_rows FROM products_replica
UNION ALL SELECT 'orders', count(*), count(*) FILTER (WHERE cdc_changed IS DISTINCT FROM 'deleted'),
       count(*) FILTER (WHERE cdc_changed = 'deleted') FROM orders_replica
UNION ALL SELECT 'order_details', count(*), count(*) FILTER (WHERE cdc_changed IS DISTINCT FROM 'deleted'),
       count(*) FILTER (WHERE cdc_changed = 'deleted') FROM order_details_replica"""

BATCH_REPORT_SQL = "WITH " + ",\n".join(events_cte(s) for s in REPLICATED) + """,
tot AS (SELECT 'products' AS t, count(*) AS n FROM products_rec
        UNION ALL SELECT 'orders', count(*) FROM orders_rec
        UNION ALL SELECT 'order_details', count(*) FROM order_details_rec),
ap AS (SELECT 'products' AS table_name, op FROM products_applied
       UNION ALL SELECT 'orders', op FROM orders_applied
       UNION ALL SELECT 'order_details', op FROM order_details_applied),
k AS (SELECT table_name, CASE op WHEN 'c' THEN 'inserted' WHEN 'u' THEN 'updated' ELSE 'deleted' END AS kind,
             count(*) AS events FROM ap GROUP BY ALL),
s AS (SELECT t AS table_name, 'skipped' AS kind, n - (SELECT count(*) FROM ap WHERE ap.table_name = tot.t) AS events FROM tot)
SELECT * FROM k UNION ALL SELECT * FROM s WHERE events > 0"""

DEDUP_CHANGE_RECORDS_SQL = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM change_log"

WINDOWED_CHANGE_COUNTS_SQL = f"""WITH {_HEAD_SQL}
SELECT topic, op, epoch_ms(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) AS window_start, count(*) AS records
FROM t WHERE op IS NOT NULL GROUP BY ALL"""

ENRICH_CHANGES_SQL = f"""WITH {events_cte(ORDER_DETAILS)}
SELECT a."partition", a."offset", CASE a.op WHEN 'c' THEN 'inserted' ELSE 'updated' END AS cdc_changed,
       a.order_detail_id, a.order_id, a.product_id, a.quantity, p.name AS product_name, p.price AS product_price
FROM order_details_applied a LEFT JOIN catalog_products p ON a.product_id = p.product_id
WHERE a.op IN ('c','u')"""
