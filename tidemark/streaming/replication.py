"""Structured Streaming replication: change records in, merged replica segments out.

Each micro-batch is decoded once (persisted), its skipped records go to a quarantine
table, and its applied events are reduced by the merge rule to one row per key and appended
to the replica store. On request a report row per change kind is written. Every output of a
batch is written under that batch's id with overwrite, so a batch that runs again after
a crash (written but not committed) replaces its own output, and the idempotent merge
makes even a duplicate harmless. No state store is needed for the replica itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.functions.envelope import decode_changes
from tidemark.operators.merge import event_rows, merge
from tidemark.operators.store import ReplicaStore
from tidemark.tables import RECORD_ID, TableSpec
from tidemark.workspace import path_exists

KINDS = ("inserted", "updated", "deleted", "skipped")
REPORT = "batch_id bigint, table_name string, kind string, events bigint, sample_keys array<bigint>"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class ReplicationTarget:
    """Where one table's stream writes: replica store, quarantine, reports, checkpoint.

    ``recovered`` lists the quarantined records that were applied later.
    """

    spec: TableSpec
    store: ReplicaStore
    quarantine: str
    recovered: str
    reports: str
    checkpoint: str

    @classmethod
    def under(cls, spark: SparkSession, root: str, spec: TableSpec) -> "ReplicationTarget":
        base = f"{root}/{spec.name}"
        return cls(
            spec=spec,
            store=ReplicaStore(spark, f"{base}/replica", spec),
            quarantine=f"{base}/quarantine",
            recovered=f"{base}/recovered",
            reports=f"{base}/reports",
            checkpoint=f"{base}/_checkpoint",
        )


def batch_metrics(spec: TableSpec) -> list[Column]:
    """Per change kind: how many events, and the keys of the first and the last of them."""
    kind = F.when(F.col("reason").isNotNull(), "skipped").otherwise(F.col("cdc_changed"))
    metrics = []
    for name in KINDS:
        own = kind == name
        key, offset = F.when(own, F.col(spec.key)), F.when(own, F.col("offset"))
        metrics += [
            F.count_if(own).alias(name), F.min_by(key, offset).alias(f"{name}_first"), F.max_by(key, offset).alias(f"{name}_last")
        ]
    return metrics


def report_rows(spark: SparkSession, metrics: dict, spec: TableSpec, batch_id: int) -> DataFrame:
    """One row per change kind that occurs in a batch, from the batch's observed metrics."""
    rows = []
    for kind in KINDS:
        if metrics[kind]:
            sample = {metrics[f"{kind}_first"], metrics[f"{kind}_last"]} - {None}
            rows.append((batch_id, spec.name, kind, metrics[kind], sorted(sample)))
    return spark.createDataFrame(rows, REPORT)


def apply_batch(
    records: DataFrame,
    batch_id: int,
    target: ReplicationTarget,
    snapshot_reads: bool = False,
    write_reports: bool = False,
) -> None:
    """Apply one micro-batch of raw records to the target (safe to repeat)."""
    spec = target.spec
    events = decode_changes(records, spec, snapshot_reads=snapshot_reads, keep_value=True)
    # Only skipped records need their raw value.
    events = events.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if events.isEmpty():
            return
        seen = Observation()
        # The pass that writes the skipped records reads every event, so it can count them all.
        counted = events.observe(seen, *batch_metrics(spec)) if write_reports else events
        skipped = counted.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")
        skipped.write.mode("overwrite").parquet(f"{target.quarantine}/batch={batch_id}")
        applied = events.filter(F.col("reason").isNull())
        target.store.append(merge(event_rows(applied, spec), spec), batch_id)
        if write_reports:
            report_rows(records.sparkSession, seen.get, spec, batch_id).coalesce(1).write.mode("overwrite").parquet(f"{target.reports}/batch={batch_id}")
    finally:
        events.unpersist()


def start_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose keyed state lives in RocksDB, so that it may outgrow memory.

    A query copies the session's settings when it starts; the session's own are put back.
    """
    before = spark.conf.get(_STATE_PROVIDER)
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_PROVIDER, before)


def start_replication(
    records: DataFrame,
    target: ReplicationTarget,
    *,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    dedup_records: bool = False,
    snapshot_reads: bool = False,
    write_reports: bool = False,
    on_batch=None,
) -> StreamingQuery:
    """Start one table's replication stream over raw change records (a streaming frame).

    ``dedup_records`` drops repeated broker records across batches with a keyed state
    store (needed only for exact per-batch counts; the replica merge is idempotent).
    ``on_batch(batch_id)`` runs after a batch's outputs are written, before its commit.
    """
    stream = records.filter(F.col("topic") == target.spec.topic)
    if dedup_records:
        stream = stream.dropDuplicates(RECORD_ID)

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, target, snapshot_reads=snapshot_reads, write_reports=write_reports)
        if on_batch is not None:
            on_batch(batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", target.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    writer = writer.queryName(f"replicate_{target.spec.name}_{abs(hash(target.checkpoint)) % 10**8}")
    return start_on_disk(records.sparkSession, writer) if dedup_records else writer.start()


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; if any fails, stop the others and raise."""
    pending = [q for q in queries if q.isActive]
    while pending:
        try:
            spark.streams.awaitAnyTermination()
        except StreamingQueryException:
            for q in queries:
                if q.isActive:
                    q.stop()
            spark.streams.resetTerminated()
            raise
        spark.streams.resetTerminated()
        pending = [q for q in queries if q.isActive]
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def read_quarantine(spark: SparkSession, target: ReplicationTarget) -> DataFrame:
    """Skipped records, each once, without those recovered since."""
    schema = "topic string, partition int, offset bigint, reason string, value binary"
    if not path_exists(spark, target.quarantine):
        return spark.createDataFrame([], schema)
    skipped = spark.read.schema(schema).parquet(target.quarantine).drop("batch").dropDuplicates(RECORD_ID)
    if path_exists(spark, target.recovered):
        skipped = skipped.join(spark.read.parquet(target.recovered), RECORD_ID, "left_anti")
    return skipped


def read_reports(spark: SparkSession, target: ReplicationTarget) -> DataFrame:
    if not path_exists(spark, target.reports):
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(target.reports).drop("batch")
