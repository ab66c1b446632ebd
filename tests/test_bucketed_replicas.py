"""Replicas in hash buckets: pruned reads, and compaction beside a stream. Rows are made up."""

import pytest

from tests.helpers import rows_of
from tidemark.operators.merge import visible
from tidemark.operators.store import ReplicaStore, stored_schema
from tidemark.tables import ORDERS


def rows(spark, *orders):
    """Stored rows from (order_id, status, sequence)."""
    full = [(k, None, None, None, None, status, "inserted", None, seq, seq) for k, status, seq in orders]
    return spark.createDataFrame(full, stored_schema(ORDERS))


def found(store, **how):
    return {(r["order_id"], r["status"]) for r in visible(store.read(**how)).collect()}


@pytest.fixture
def store(spark, tmp_path):
    made = ReplicaStore(spark, str(tmp_path / "orders"), ORDERS)
    made.create(rows(spark, *[(i, "old", -1) for i in range(40)]))
    return made


def test_batch_stored_during_compaction_is_kept(spark, store):
    store.append(rows(spark, (1, "first", 5)), 0)

    def while_stored(merged):
        store.append(rows(spark, (2, "second", 6), (99, "new", 7)), 1)
        store.amend(rows(spark, (3, "extra", 4)))
        return merged

    store.rewrite(while_stored)
    expected = {(i, {1: "first", 2: "second", 3: "extra"}.get(i, "old")) for i in range(40)} | {(99, "new")}
    assert found(store) == expected
    again = ReplicaStore(spark, store.root, ORDERS)  # as after a restart
    assert found(again) == expected
    again.compact()
    assert found(again) == expected and len(again.parts()) == 1 and again.read_parts().count() == 41


def test_newest_batch_can_run_again_after_compaction(spark, store):
    store.append(rows(spark, (1, "first", 5)), 0)
    store.append(rows(spark, (1, "second", 6)), 1)
    store.compact(keep_newest=True)
    assert (1, "first") in found(store, before_batch=1) and (1, "second") in found(store)
    store.append(rows(spark, (1, "second", 6), (2, "second", 6)), 1)
    assert {(1, "second"), (2, "second")} < found(store)


def test_replaced_parts_go_at_the_next_compaction(spark, store):
    store.append(rows(spark, (1, "first", 5)), 0)
    before = store.read()
    store.compact()
    assert before.count() == 40  # its files are still there
    store.compact()
    assert sorted(store._numbers()) == ["base", "batch", "extra"] and store._numbers()["batch"] == []


def test_read_of_some_keys_opens_their_buckets_only(spark, store):
    store.append(rows(spark, (7, "new", 5)), 0)
    keys = spark.createDataFrame([(7,), (8,), (7,), (None,)], "order_id long")
    some = store.read(keys=keys)
    assert rows_of(some.select("order_id", "status")) == [(7, "new"), (8, "old")]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert found(store, keys=keys.limit(0)) == set()


def test_table_without_a_base(spark, tmp_path):
    made = ReplicaStore(spark, str(tmp_path / "none"), ORDERS)
    assert not made.exists() and made.read().count() == 0
    with pytest.raises(RuntimeError, match="no base"):
        made.append(rows(spark, (1, "x", 1)), 0)
    made.create_empty()
    assert made.exists() and made.read().count() == 0
