"""Tables loaded in chunks beside their stream, and reports taken while a batch is written.
All orders are made up."""

import pytest

from tests.helpers import duck, record, records_df, rows_of, sql_rows
from tests.test_restarts_and_rules import insert, write_log
from tidemark.plans import replica_sql
from tidemark.sources.changelog import stream_change_log
from tidemark.streaming.chunked import ChunkedLoad, load_in_chunks
from tidemark.streaming.replication import ReplicationTarget, apply_batch, read_reports
from tidemark.tables import ORDERS


def test_result_equals_a_replica_loaded_whole(spark, sf0001):
    assert rows_of(load_in_chunks(spark, sf0001)) == sql_rows(duck(sf0001), replica_sql.ORDERS_REPLICA_SQL)


def change(op, order, status=None):
    if op == "d":
        return {"before": {"order_id": order}, "after": None, "op": "d", "ts_ms": 1772366400000}
    return insert(order, status=status) | {"op": op}


def test_changes_during_a_chunk_and_a_stopped_load(spark, tmp_path):
    """Order n's row changes just before or just after its chunk is read."""
    folder, root = str(tmp_path / "shop"), str(tmp_path / "replica")
    table = {n: "old" for n in range(1, 9)}
    write_log(spark, folder, [record(ORDERS.topic, None, change("u", 1, "first"), 1)])
    table[1] = "first"
    reads = []

    def source():
        rows = [(n, None, None, None, None, s) for n, s in sorted(table.items())]
        reads.append(len(reads))
        if len(reads) == 3:  # the second chunk
            raise ConnectionError("source went away")
        if len(reads) == 2:
            # These happen after the rows above were read.
            write_log(spark, folder, [record(ORDERS.topic, None, change("u", 2, "new"), 2), record(ORDERS.topic, None, change("d", 3), 3),
                                      record(ORDERS.topic, None, change("u", 8, "new"), 4), record(ORDERS.topic, None, change("c", 9, "new"), 5)])
            table.update({2: "new", 8: "new", 9: "new"})
            del table[3]
        return spark.createDataFrame(rows, ORDERS.schema)

    def load():
        made = ChunkedLoad(ReplicationTarget.under(spark, root, ORDERS), source, f"{root}/load", chunks=2)
        made.run(stream_change_log(spark, f"{folder}/change_log.parquet"), "1 second")
        return made

    with pytest.raises(ConnectionError):
        load()
    made = load()
    assert len(reads) == 4  # key ranges, first chunk, failed second chunk, second chunk
    assert [r["chunk"] for r in made.notes().orderBy("chunk").collect()] == [0, 1]
    stored = {r["order_id"]: (r["status"], r["cdc_changed"]) for r in made.target.store.read().collect()}
    assert {n: s for n, (s, changed) in stored.items() if changed != "deleted"} == table
    assert stored[3] == ("old", "deleted") and stored[9] == ("new", "inserted")


def test_batch_report_is_observed_while_writing(spark, tmp_path):
    target = ReplicationTarget.under(spark, str(tmp_path), ORDERS)
    target.store.create_empty()
    changes = [change("c", 5, "a"), change("c", 3, "a"), change("c", 4, "a"), change("u", 3, "b"), "no json", None]
    records = records_df(spark, [record(ORDERS.topic, None, c, i) for i, c in enumerate(changes)]).repartition(3)
    for _ in range(2):  # a batch that runs again replaces its report
        apply_batch(records, 0, target, write_reports=True)
    assert rows_of(read_reports(spark, target)) == [
        (0, "orders", "inserted", 3, (4, 5)), (0, "orders", "skipped", 2, ()), (0, "orders", "updated", 1, (3,))
    ]
