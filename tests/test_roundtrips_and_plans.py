"""Exact round trips (encode then decode, capture then apply), a JDBC snapshot read
against an embedded database, and plan-shape checks."""

import uuid

from pyspark.sql import functions as F

from tests.helpers import rows_of
from tidemark.functions.envelope import applied, decode_changes
from tidemark.operators.merge import build_replica, live_rows, replica_view
from tidemark.plans import capture
from tidemark.plans.shop import ShopData
from tidemark.sources.snapshots import jdbc_snapshot_scan
from tidemark.tables import ORDERS, PRODUCTS


def _as_records(df, spec):
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(spec.topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def test_snapshot_reads_decode_back_to_the_source_rows(spark, sf0001):
    shop = ShopData(spark, sf0001)
    msgs = capture.encode_snapshot_reads(spark, sf0001)
    assert msgs.count() == shop.snapshot(ORDERS).count()
    ev = applied(decode_changes(_as_records(msgs, ORDERS), ORDERS, snapshot_reads=True))
    assert rows_of(ev.select(*ORDERS.columns)) == rows_of(shop.snapshot(ORDERS))
    assert ev.filter(F.col("ts_ms") != 1772323200000).count() == 0


def test_captured_records_applied_to_old_give_new(spark, sf0001):
    shop = ShopData(spark, sf0001)
    recs = capture.capture_to_change_records(spark, sf0001)
    ops = {r["op"] for r in recs.select("op").distinct().collect()}
    assert ops <= {"c", "u", "d"}
    ev = applied(decode_changes(_as_records(recs, ORDERS), ORDERS))
    rep = live_rows(replica_view(build_replica(shop.snapshot(ORDERS), ev, ORDERS), ORDERS))
    new = shop.order_exports().select(*ORDERS.columns)
    assert rows_of(rep.select(*ORDERS.columns)) == rows_of(new)


def test_capture_changes_applied_gives_new_version(spark, sf0001):
    shop = ShopData(spark, sf0001)
    events = capture.capture_changes(spark, sf0001)
    old = shop.snapshot(ORDERS)
    kept = old.join(events.select("order_id"), "order_id", "left_anti")
    upserts = events.filter(F.col("op") != "d").select(*ORDERS.columns)
    assert rows_of(kept.unionByName(upserts)) == rows_of(shop.order_exports().select(*ORDERS.columns))


def test_jdbc_snapshot_scan_reads_ranges_in_parallel(spark, sf0001):
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src = ShopData(spark, sf0001).snapshot(PRODUCTS)
    src.write.format("jdbc").options(url=url, dbtable="products", **props).save()
    df = jdbc_snapshot_scan(spark, url, "products", PRODUCTS, props, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert rows_of(df) == rows_of(src)
    assert df.schema == PRODUCTS.schema or [f.dataType for f in df.schema] == [f.dataType for f in PRODUCTS.schema]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replica_plan_is_jvm_side_with_pushdown(spark, sf001):
    shop = ShopData(spark, sf001)
    plan = _plan(shop.replica(ORDERS))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,ecommerce.public.orders)]" in plan
    # One partial and one final aggregate around the key shuffle; no window over the table.
    assert "Window" not in plan
