"""A product with most records, late copies after a purge, bounded batches and stream outputs."""

import datetime
import os

from tests.helpers import record, records_df
from tidemark.sources.changelog import stream_change_log
from tidemark.streaming import jobs
from tidemark.tables import ORDERS

NOON = 1772366400000


def change(op, order, ts=NOON, **fields):
    row = {"order_id": order, **fields}
    return {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": ts}


def write_log(spark, folder, records):
    records_df(spark, records).coalesce(1).write.mode("append").parquet(f"{folder}/change_log.parquet")


def test_several_files_make_several_batches(spark, tmp_path):
    folder, root = str(tmp_path / "shop"), str(tmp_path / "out")
    for i in range(3):
        write_log(spark, folder, [record(ORDERS.topic, {"order_id": i}, change("c", i), i)])
    stream = stream_change_log(spark, f"{folder}/change_log.parquet", max_bytes_per_trigger=1)
    writer = stream.writeStream.format("parquet").option("path", root).option("checkpointLocation", f"{root}/_checkpoint")
    jobs.await_all(spark, [writer.trigger(availableNow=True).start()])
    assert spark.read.parquet(root).count() == 3
    assert len([n for n in os.listdir(f"{root}/_checkpoint/commits") if n.isdigit()]) == 3
