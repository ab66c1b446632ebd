"""Load a large table in key ranges while its change stream is already being applied.

A snapshot of a large table takes hours, and the source goes on changing. Here the stream
starts first, and the table is read in chunks beside it. A row that changes around the time
its chunk is read may be read in its old or its new state. Either is right in the end: a
chunk's rows stand before all changes, so a change that the stream brings, earlier or later,
replaces them. The replica is complete once the stream has passed everything that the log
held when the last chunk had been read.

Each chunk is noted when it is stored, with the newest micro-batch before and after it was
read. A load that was stopped goes on at its first chunk without a note.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import replica_view, snapshot_rows
from tidemark.plans.shop import CHANGE_LOG_TABLE, ShopData
from tidemark.sources.changelog import stream_change_log
from tidemark.streaming.replication import ReplicationTarget, start_replication
from tidemark.tables import ORDERS
from tidemark.workspace import new_work_dir, path_exists

NOTE = "chunk int, batch_before bigint, batch_after bigint"


class ChunkedLoad:
    """``source()`` gives the table as it is now; only the chunk's key range is read from it.

    ``path`` is the load's own folder: the key ranges, fixed when the load first starts, and
    the notes of stored chunks.
    """

    def __init__(self, target: ReplicationTarget, source: Callable[[], DataFrame], path: str, chunks: int = 8):
        self.target = target
        self.source = source
        self.path = path
        self.chunks = chunks
        self.spark = target.store.spark

    def ranges(self) -> list[Row]:
        """(chunk, low, high): keys from low up to, not including, high; null is unbounded."""
        plan = f"{self.path}/ranges"
        if not path_exists(self.spark, f"{plan}/_SUCCESS"):
            shares = [i / self.chunks for i in range(1, self.chunks)]
            cuts = self.source().agg(F.percentile_approx(self.target.spec.key, shares)).first()[0] if shares else []
            edges = [None, *sorted(set(cuts or [])), None]
            rows = [(i, low, high) for i, (low, high) in enumerate(zip(edges, edges[1:]))]
            self.spark.createDataFrame(rows, "chunk int, low bigint, high bigint").coalesce(1).write.mode("overwrite").parquet(plan)
        return self.spark.read.parquet(plan).orderBy("chunk").collect()

    def notes(self) -> DataFrame:
        """One row per stored chunk."""
        if not path_exists(self.spark, f"{self.path}/stored"):
            return self.spark.createDataFrame([], NOTE)
        return self.spark.read.schema(NOTE).parquet(f"{self.path}/stored/*")

    def _inside(self, low: int | None, high: int | None) -> Column:
        key = F.col(self.target.spec.key)
        below = F.lit(True) if high is None else key < high
        # A row without a key belongs to the first range.
        return (below | key.isNull()) if low is None else (key >= low) & below

    def load_chunk(self, chunk: Row) -> None:
        store, spec = self.target.store, self.target.spec
        before = store.last_batch()
        rows = snapshot_rows(self.source().filter(self._inside(chunk["low"], chunk["high"])), spec)
        store.amend(rows.repartition(store.buckets(), spec.key))
        note = self.spark.createDataFrame([(chunk["chunk"], before, store.last_batch())], NOTE)
        note.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/stored/{chunk['chunk']}")

    def run(self, log: DataFrame, trigger: str = "10 seconds") -> None:
        """Load the chunks that are left while ``log`` (a stream of records) is applied.

        Returns when the stream has caught up with the last chunk. The stream can then be
        started again on the same target, and goes on from there.
        """
        if not self.target.store.exists():
            self.target.store.create_empty()
        stream = start_replication(log, self.target, available_now=False, processing_time=trigger)
        try:
            done = {r["chunk"] for r in self.notes().collect()}
            for chunk in self.ranges():
                if chunk["chunk"] not in done:
                    self.load_chunk(chunk)
            stream.processAllAvailable()
        finally:
            stream.stop()


def load_in_chunks(spark: SparkSession, source_dir: str, root: str | None = None, chunks: int = 4) -> DataFrame:
    """The orders replica, loaded in key ranges while the orders stream is applied.

    It equals a replica that was loaded whole before its stream started. A second run on the
    same ``root`` goes on where the first stopped.
    """
    shop = ShopData(spark, source_dir)
    root = root or new_work_dir(spark, "chunked-load")
    target = ReplicationTarget.under(spark, root, ORDERS)
    load = ChunkedLoad(target, lambda: shop.snapshot(ORDERS), f"{root}/load", chunks)
    load.run(stream_change_log(spark, shop.path(CHANGE_LOG_TABLE)), trigger="1 second")
    return replica_view(target.store.read(), ORDERS)
