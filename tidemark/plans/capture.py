"""Change capture from table versions, and encoding changes as broker messages.

``diff_versions`` derives insert, update and delete events from two versions of a keyed
table with one full outer join on the key. ``encode_envelope`` writes row images as
schema-less JSON messages (decimals as numbers, timestamps as epoch microseconds), the
inverse of the envelope parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import timestamp_to_epoch_micros
from tidemark.operators.digests import differing_rows
from tidemark.operators.merge import live_rows
from tidemark.plans.params import SNAPSHOT_INSTANT_MS
from tidemark.plans.replica_sql import replica_cte
from tidemark.plans.shop import ShopData
from tidemark.sources.snapshots import conform
from tidemark.tables import ORDERS, TableSpec
from tidemark.workspace import new_work_dir, stored


def diff_versions(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """One event per changed key: op c (new only), d (old only) or u (any column differs,
    compared exactly and null-safe). Image columns hold the new row, null for deletes."""
    k = spec.key
    o = old.select(*spec.columns).alias("o")
    n = new.select(*spec.columns).alias("n")
    j = o.join(n, F.col(f"o.{k}") == F.col(f"n.{k}"), "full_outer")
    changed = F.lit(False)
    for c in spec.data_columns:
        changed = changed | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    op = F.when(F.col(f"o.{k}").isNull(), "c").when(F.col(f"n.{k}").isNull(), "d").when(changed, "u")
    out = j.select(
        F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k),
        op.alias("op"),
        *[F.col(f"n.{c}").alias(c) for c in spec.data_columns],
    )
    return out.filter(F.col("op").isNotNull())


def capture_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert, update and delete events between the orders snapshot and the later export."""
    shop = ShopData(spark, source_dir)
    return diff_versions(shop.snapshot(ORDERS), shop.order_exports(), ORDERS).select(
        "order_id", "op", *ORDERS.data_columns
    )


CAPTURE_CHANGES_SQL = """SELECT coalesce(o.order_id, n.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'c' WHEN n.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.customer_name, n.address, n.phone, n.order_date, n.status
FROM shop_orders o FULL OUTER JOIN order_exports n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL
   OR o.customer_name IS DISTINCT FROM n.customer_name OR o.address IS DISTINCT FROM n.address
   OR o.phone IS DISTINCT FROM n.phone OR o.order_date IS DISTINCT FROM n.order_date
   OR o.status IS DISTINCT FROM n.status"""


def export_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The events that turn the orders replica, as of the time of a full export, into that export.

    The two are nearly equal, so ranges of keys are compared by digests first, and only rows
    of ranges that differ are joined.
    """
    shop = ShopData(spark, source_dir)
    export = shop.order_exports()
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    instant = export.agg(F.timestamp_diff("MILLISECOND", epoch, F.max("exported_at"))).first()[0]
    replica = stored(live_rows(shop.replica(ORDERS, until_ms=instant)).select(*ORDERS.columns), "replica-at-export")
    return diff_versions(*differing_rows(replica, conform(export, ORDERS), ORDERS.key), ORDERS)


EXPORT_CORRECTIONS_SQL = f"""WITH {replica_cte(ORDERS, "(SELECT epoch_ms(max(exported_at)) FROM order_exports)")}
SELECT coalesce(o.order_id, n.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'c' WHEN n.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.customer_name, n.address, n.phone, n.order_date, n.status
FROM orders_live o FULL OUTER JOIN order_exports n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL
   OR o.customer_name IS DISTINCT FROM n.customer_name OR o.address IS DISTINCT FROM n.address
   OR o.phone IS DISTINCT FROM n.phone OR o.order_date IS DISTINCT FROM n.order_date
   OR o.status IS DISTINCT FROM n.status"""


def _json_image(spec: TableSpec, prefix: str = "") -> Column:
    fields = []
    for c in spec.columns:
        col = F.col(f"{prefix}{c}")
        if c in spec.micros_columns:
            col = timestamp_to_epoch_micros(col)
        fields.append(col.alias(c))
    return F.struct(*fields)


def encode_envelope(events: DataFrame, spec: TableSpec, ts_ms: Column) -> DataFrame:
    """Key and value JSON messages for change events (columns: key, op, image columns).

    c, u and r carry the full after image and a null before; d carries only the key in
    before. Null fields are written, not omitted.
    """
    key_struct = F.struct(F.col(spec.key).alias(spec.key))
    is_delete = F.col("op") == "d"
    image = _json_image(spec)
    envelope = F.struct(
        F.when(is_delete, key_struct).alias("before"),
        F.when(~is_delete, image).alias("after"),
        F.col("op").alias("op"),
        ts_ms.cast("long").alias("ts_ms"),
    )
    opts = {"ignoreNullFields": "false"}
    return events.select(
        F.col(spec.key),
        "op",
        F.to_json(key_struct, opts).alias("key"),
        F.to_json(envelope, opts).alias("value"),
    )


def encode_snapshot_reads(spark: SparkSession, source_dir: str, ts_ms: int = SNAPSHOT_INSTANT_MS) -> DataFrame:
    """The orders snapshot as snapshot-read (op r) messages for bootstrapping consumers."""
    rows = ShopData(spark, source_dir).snapshot(ORDERS).withColumn("op", F.lit("r"))
    return encode_envelope(rows, ORDERS, F.lit(ts_ms)).select("order_id", "key", "value")


def capture_to_change_records(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Change records between the orders snapshot and export, written as topic messages."""
    shop = ShopData(spark, source_dir)
    export = shop.order_exports()
    events = diff_versions(shop.snapshot(ORDERS), export, ORDERS)
    # Every export row carries the same export time; deletes have no export row, so the
    # one export instant (a single scalar) stamps all messages.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    instant = export.agg(F.timestamp_diff("MILLISECOND", epoch, F.max("exported_at"))).collect()[0][0]
    msgs = encode_envelope(events, ORDERS, F.lit(instant)).withColumn("topic", F.lit(ORDERS.topic))
    root = target_dir or new_work_dir(spark, "capture-topics")
    path = f"{root}/{ORDERS.topic}"
    msgs.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "order_id",
        "op",
    ).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(
        "topic", "order_id", "op", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
