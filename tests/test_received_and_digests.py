"""Records counted once by bitmaps, and versions compared by digests. All rows are made up."""

import random

from pyspark.sql import functions as F

from tests.helpers import record, records_df, rows_of
from tidemark.operators.digests import differing_rows, differing_slots
from tidemark.plans.capture import diff_versions
from tidemark.streaming import received
from tidemark.tables import ORDERS


def test_each_record_is_new_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(received, "COMPACT_EVERY", 2)
    ledger = received.ReceivedRecords(spark, str(tmp_path / "received"))
    r, seen = random.Random(4), set()
    edges = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 2**40]
    for batch_id in range(5):
        ids = [(t, p, o) for t in "ab" for p in (0, 1) for o in r.choices(edges + list(range(40)), k=12)]
        batch = records_df(spark, [record(t, None, None, o, p) for t, p, o in ids])
        expected = sorted(set(ids) - seen)
        for _ in range(2):  # a batch that stops before its commit runs again
            new = ledger.unseen(batch, batch_id).select("topic", "partition", "offset")
            assert sorted(map(tuple, new.collect())) == expected
        seen |= set(ids)
    counts = {(t, p): sum((t, p) == i[:2] for i in seen) for t in "ab" for p in (0, 1)}
    assert {(c["topic"], c["partition"]): c["records"] for c in ledger.count().collect()} == counts
    assert ledger.read().count() <= 4 * 5


def test_a_restarted_ledger_goes_on(spark, tmp_path):
    batch = records_df(spark, [record("a", None, None, 5)])
    path = str(tmp_path / "received")
    assert received.ReceivedRecords(spark, path).unseen(batch, 0).count() == 1
    assert received.ReceivedRecords(spark, path).unseen(batch, 1).count() == 0


def test_only_differing_ranges_are_joined(spark):
    def version(change):
        rows = spark.range(20_000).select(
            F.col("id").alias("order_id"), F.lit("A").alias("customer_name"), F.lit("x").alias("address"), F.lit(None).cast("string").alias("phone"),
            F.lit("2026-01-01").cast("timestamp_ntz").alias("order_date"), F.lit("pending").alias("status"),
        )
        return change(rows)

    old = version(lambda rows: rows.filter("order_id <> 9000"))
    # A value that moves to the next column, a new row and a missing one.
    moved = F.col("order_id") == 3
    new = version(lambda rows: rows.filter("order_id <> 15000").withColumn("phone", F.when(moved, F.col("address"))).withColumn("address", F.when(~moved, F.col("address"))))
    assert differing_slots(old, new, "order_id").count() == 3
    left, right = differing_rows(old, new, "order_id")
    assert max(left.count(), right.count()) <= 3 * 256
    events = rows_of(diff_versions(left, right, ORDERS))
    assert events == rows_of(diff_versions(old, new, ORDERS))
    assert [(e[0], e[1]) for e in sorted(events)] == [(3, "u"), (9000, "c"), (15000, "d")]
