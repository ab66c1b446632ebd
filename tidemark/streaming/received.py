"""Which broker records a stream has received, one bit per offset.

Brokers deliver records twice now and then, sometimes days apart. To count each record once,
a stream must remember every record it has had. A bitmap of 32,768 neighbouring offsets takes
4 KB however many of them have arrived, where a keyed state holds a row of its own for each.
Bitmaps are merged by OR, so a batch only adds its own, and one that runs again replaces them.

Use ``unseen`` inside ``foreachBatch``. It costs a few small jobs per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.buckets import BucketedTable
from tidemark.tables import RECORD_ID

BLOCK = ["topic", "partition", "block"]
BITMAPS = (
    T.StructType().add("topic", T.StringType()).add("partition", T.IntegerType()).add("block", T.LongType()).add("offsets", T.BinaryType())
)
#: Batches between two compactions of the bitmaps.
COMPACT_EVERY = 32


def _block() -> Column:
    return F.bitmap_bucket_number("offset").alias("block")


def _is_set(bitmap: str, position: Column) -> Column:
    """Whether a bit is set; false without a bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


class ReceivedRecords(BucketedTable):
    """The bitmaps of one stream, kept in a folder beside its checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, BITMAPS, BLOCK, lambda rows: rows.groupBy(*BLOCK).agg(F.bitmap_or_agg("offsets").alias("offsets")))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records of a batch that neither it nor an earlier batch had before.

        The batch is noted first. If it stops later and runs again, it gets the same answer.
        """
        if not self.exists():
            self.create_empty()
        own = batch.groupBy("topic", "partition", _block()).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"))
        self.append(own, batch_id)
        seen = self.read(before_batch=batch_id, keys=self.keys_of(batch_id))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.compact(keep_newest=True)
        once = batch.dropDuplicates(RECORD_ID).withColumn("block", _block())
        known = _is_set("offsets", F.bitmap_bit_position("offset"))
        return once.join(seen, BLOCK, "left").filter(~known).select(*batch.columns)

    def count(self) -> DataFrame:
        """Distinct records received per topic and partition."""
        return self.read().groupBy("topic", "partition").agg(F.sum(F.bitmap_count("offsets")).alias("records"))
