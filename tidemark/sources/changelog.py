"""Change-record sources: the broker's raw records, batch or streaming.

A record has the Kafka source shape (key, value, topic, partition, offset, timestamp,
timestampType). Offline, records are Parquet files with the same columns; with a broker,
``kafka_change_stream`` builds the equivalent Kafka reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import CHANGE_RECORD_SCHEMA, RECORD_ID
from tidemark.workspace import is_file

#: Record files that one micro-batch takes on; a file is never split.
BATCH_BYTES = 16 << 30


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """All records stored under ``path`` as one batch."""
    return spark.read.schema(CHANGE_RECORD_SCHEMA).parquet(path)


def stream_change_log(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Records under ``path`` as a stream; each new file is picked up once.

    Micro-batches are bounded by bytes, or by files where their number is given.

    ``path`` is a folder of record files, or a single file (watched through its folder
    with a file-name filter).
    """
    reader = spark.readStream.schema(CHANGE_RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def kafka_change_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to change topics on a Kafka broker (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def for_topics(records: DataFrame, topics: list[str]) -> DataFrame:
    return records.filter(F.col("topic").isin(*topics))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each broker record once: copies share (topic, partition, offset)."""
    return records.dropDuplicates(RECORD_ID)


def route_captured_tables(records: DataFrame, captured: DataFrame) -> DataFrame:
    """Keep records of captured topics, tag each with its table, once per record.

    Records of other topics (heartbeats) are dropped. The join strategy is left to
    adaptive execution, which broadcasts the capture list after measuring it.
    """
    tables = captured.select("topic", "table_name").dropDuplicates(["topic"])
    kept = records.join(tables, "topic", "inner")
    return distinct_records(kept).select("table_name", "topic", "partition", "offset", "key", "value")


def stage_change_log(records: DataFrame, path: str, files: int) -> None:
    """Write records as ``files`` offset-ordered Parquet files, so a file stream reading
    them with ``maxFilesPerTrigger`` replays the log in bounded, ordered micro-batches."""
    (
        records.repartitionByRange(files, "offset", "partition", "topic")
        .sortWithinPartitions("offset")
        .write.mode("errorifexists")
        .parquet(path)
    )
