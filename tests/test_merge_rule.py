"""The replica rule on small hand-built change streams, one scenario per edge case."""

import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import record, records_df, rows_of
from tidemark.functions.envelope import applied, decode_changes
from tidemark.operators.merge import build_replica, event_rows, merge, replica_view, snapshot_rows
from tidemark.tables import ORDERS, PRODUCTS

TOPIC = PRODUCTS.topic


def after(pid, price=10.5, name="Lamp", description="desk lamp", stock=5):
    return {"product_id": pid, "name": name, "description": description, "price": price, "stock_quantity": stock}


def env(op, image=None, key=None, ts=1772323200000):
    return {
        "before": {"product_id": key} if op == "d" else None,
        "after": image,
        "source": {"table": "products", "txId": 1, "lsn": 1, "ts_ms": ts},
        "op": op,
        "ts_ms": ts,
    }


def replica(spark, recs, snapshot=None):
    events = applied(decode_changes(records_df(spark, recs), PRODUCTS))
    snap = None
    if snapshot is not None:
        snap = spark.createDataFrame(snapshot, PRODUCTS.schema)
    out = replica_view(build_replica(snap, events, PRODUCTS), PRODUCTS)
    return {r["product_id"]: r for r in out.collect()}


def test_insert(spark):
    rep = replica(spark, [record(TOPIC, {"product_id": 1}, env("c", after(1)), 10)])
    assert rep[1]["cdc_changed"] == "inserted" and rep[1]["price"] == Decimal("10.50")


def test_insert_then_two_updates_in_one_batch(spark):
    recs = [
        record(TOPIC, None, env("c", after(1, price=1.0)), 10),
        record(TOPIC, None, env("u", after(1, price=2.0), ts=1772323200001), 11),
        record(TOPIC, None, env("u", after(1, price=3.0), ts=1772323200001), 12),
    ]
    rep = replica(spark, recs)
    assert rep[1]["price"] == Decimal("3.00") and rep[1]["cdc_changed"] == "updated"


def test_delete_keeps_last_image_and_delete_time(spark):
    recs = [
        record(TOPIC, None, env("c", after(1, price=1.0)), 10),
        record(TOPIC, None, env("u", after(1, price=2.0)), 11),
        record(TOPIC, None, env("d", key=1, ts=1772323209000), 12),
    ]
    rep = replica(spark, recs)
    assert rep[1]["price"] == Decimal("2.00") and rep[1]["cdc_changed"] == "deleted"
    assert rep[1]["cdc_time"] == datetime.datetime(2026, 3, 1, 0, 0, 9)


def test_delete_of_unseen_key_shows_nothing(spark):
    assert replica(spark, [record(TOPIC, None, env("d", key=9), 10)]) == {}


def test_insert_delete_insert(spark):
    recs = [
        record(TOPIC, None, env("c", after(1, price=1.0)), 10),
        record(TOPIC, None, env("d", key=1), 11),
        record(TOPIC, None, env("c", after(1, price=4.0)), 12),
    ]
    rep = replica(spark, recs)
    assert rep[1]["price"] == Decimal("4.00") and rep[1]["cdc_changed"] == "inserted"


def test_snapshot_only_has_no_label(spark):
    snap = [(1, "Lamp", None, Decimal("3.00"), 2)]
    rep = replica(spark, [], snapshot=snap)
    assert rep[1]["cdc_changed"] is None and rep[1]["cdc_time"] is None


def test_snapshot_then_update_and_snapshot_then_delete(spark):
    snap = [(1, "Lamp", None, Decimal("3.00"), 2), (2, "Desk", None, Decimal("9.00"), 1)]
    recs = [record(TOPIC, None, env("u", after(1, price=5.0)), 10), record(TOPIC, None, env("d", key=2), 11)]
    rep = replica(spark, recs, snapshot=snap)
    assert rep[1]["price"] == Decimal("5.00") and rep[1]["cdc_changed"] == "updated"
    assert rep[2]["price"] == Decimal("9.00") and rep[2]["cdc_changed"] == "deleted"


def test_update_to_null_stays_null(spark):
    recs = [
        record(TOPIC, None, env("c", after(1, description="old")), 10),
        record(TOPIC, None, env("u", after(1, description=None)), 11),
    ]
    assert replica(spark, recs)[1]["description"] is None


def test_late_delivery_is_ordered_by_offset(spark):
    # The delete has the higher offset but is listed (delivered) first.
    recs = [record(TOPIC, None, env("d", key=1), 12), record(TOPIC, None, env("c", after(1)), 10)]
    assert replica(spark, recs)[1]["cdc_changed"] == "deleted"


def test_exact_price_and_timestamps(spark):
    recs = [record(TOPIC, None, env("c", after(1, price=12345678.91)), 10)]
    assert replica(spark, recs)[1]["price"] == Decimal("12345678.91")
    orders = [
        record(ORDERS.topic, None, {"op": "c", "ts_ms": "1772323200000", "after": {"order_id": 1, "order_date": 1754038800000001}}, 1),
        record(ORDERS.topic, None, {"op": "c", "ts_ms": 1772323200000, "after": {"order_id": 2, "order_date": None}}, 2),
    ]
    ev = {r["order_id"]: r for r in decode_changes(records_df(spark, orders), ORDERS).collect()}
    assert ev[1]["order_date"] == datetime.datetime(2025, 8, 1, 9, 0, 0, 1)
    assert ev[2]["order_date"] is None
    assert ev[1]["cdc_time"] == ev[2]["cdc_time"]


@pytest.mark.parametrize(
    "value, reason",
    [
        (None, "null_value"),
        ('{"before":null,"after":{"product_id":1,', "bad_json"),
        ("[1, 2]", "bad_json"),
        ({"schema": {}, "payload": {"op": "c"}}, "wrapped"),
        ({"payload": None}, "wrapped"),
        ('{"op":"u","after":{"product_id":1}} {"op":"u","after":{"product_id":2}}', "bad_json"),
        ({"op": "t", "ts_ms": 1}, "unknown_op"),
        ({"op": "r", "after": {"product_id": 1}}, "unknown_op"),
        ({"ts_ms": 1}, "unknown_op"),
        ({"op": "d", "before": {"product_id": None}}, "null_key"),
        ({"op": "u", "after": {"name": "x"}}, "null_key"),
    ],
)
def test_skip_reasons(spark, value, reason):
    ev = decode_changes(records_df(spark, [record(TOPIC, None, value, 1)]), PRODUCTS).collect()
    assert ev[0]["reason"] == reason


def test_snapshot_reads_apply_when_opted_in(spark):
    recs = records_df(spark, [record(TOPIC, None, env("r", after(1)), 1)])
    ev = decode_changes(recs, PRODUCTS, snapshot_reads=True).collect()[0]
    assert ev["reason"] is None and ev["cdc_changed"] is None


def test_empty_batch(spark):
    assert replica(spark, []) == {}


ops = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["c", "u", "d"]), st.integers(1, 50)), min_size=0, max_size=25
)


@settings(max_examples=25, deadline=None)
@given(ops, st.integers(1, 4), st.randoms(use_true_random=False))
def test_batching_order_and_repeats_do_not_matter(spark, seq, nbatches, rnd):
    recs = []
    for i, (pid, op, price) in enumerate(seq):
        value = env("d", key=pid) if op == "d" else env(op, after(pid, price=float(price)))
        recs.append(record(TOPIC, None, value, i + 1))
    snap = spark.createDataFrame([(1, "Lamp", None, Decimal("3.00"), 2)], PRODUCTS.schema)
    whole = merge(
        snapshot_rows(snap, PRODUCTS).unionByName(
            event_rows(applied(decode_changes(records_df(spark, recs), PRODUCTS)), PRODUCTS)
        ),
        PRODUCTS,
    )
    shuffled = recs + rnd.sample(recs, k=min(3, len(recs)))
    rnd.shuffle(shuffled)
    parts = snapshot_rows(snap, PRODUCTS)
    for b in range(nbatches):
        chunk = shuffled[b::nbatches]
        ev = event_rows(applied(decode_changes(records_df(spark, chunk), PRODUCTS)), PRODUCTS)
        parts = merge(parts.unionByName(merge(ev, PRODUCTS)), PRODUCTS)
    assert rows_of(whole) == rows_of(parts)


def test_replay_of_old_batch_changes_nothing(spark):
    first = [record(TOPIC, None, env("c", after(1, price=1.0)), 10)]
    second = [record(TOPIC, None, env("u", after(1, price=2.0)), 11)]

    def reduced(recs):
        return merge(event_rows(applied(decode_changes(records_df(spark, recs), PRODUCTS)), PRODUCTS), PRODUCTS)

    once = merge(reduced(first).unionByName(reduced(second)), PRODUCTS)
    replayed = merge(once.unionByName(reduced(first)), PRODUCTS)
    assert rows_of(once) == rows_of(replayed)
    assert replayed.filter(F.col("product_id") == 1).collect()[0]["price"] == Decimal("2.00")
