"""Contiguous shards of nearly equal bytes.

Rows are range-partitioned by id. Each partition's byte total (one number per partition)
gives the partition's place in one global prefix sum, and the sum is cut at equal targets.
A row belongs to the shard in which its middle byte falls, so shards are contiguous in id
order and differ from the target by no more than one row at either end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fixed, read_table, running_totals, shuffle_partitions

ROW_OVERHEAD_BYTES = 8


def balanced_shards(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0).

    ``size`` is a non-null, positive number of bytes. Null keys come first; rows with equal
    keys stay next to each other in any order. An empty table gives an empty result.
    """
    ordered = fixed(
        rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.col(size).cast("long").alias("_size"))
        .repartitionByRange(shuffle_partitions(rows.sparkSession), "_key", "_size")
        .sortWithinPartitions("_key", "_size")
        .select("_row", "_size", F.lit(1).alias("_one"), F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    )
    placed = running_totals(ordered, [], "_part", ["_at"], {"_start": "_size", "_index": "_one"})
    total = ordered.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    middle = (F.col("_start") + F.col("_size") / 2) * shards / F.lit(float(max(total, 1)))
    placed = placed.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    # One row per shard.
    return placed.join(F.broadcast(first), "shard").select("_row.*", "shard", (F.col("_index") - F.col("_first")).alias("slot"))


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with its size and checksum for reading jobs to verify.

    A null text counts as empty. Repeated rows each get a slot of their own.
    """
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return balanced_shards(sized, "doc_id", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
