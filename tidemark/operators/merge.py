"""The keyed merge rule shared by every replica.

Each event has a sequence number that rises per key (the record offset; snapshot rows
use -1). For each key:

1. the row data comes from the highest-sequence event that carries an image (insert,
   update or snapshot row); that number is stored as ``cdc_image_seq``;
2. ``cdc_changed`` and ``cdc_time`` come from the highest-sequence event of any kind;
   that number is stored as ``cdc_seq``;
3. a key with no image yet (only deletes) is stored but hidden.

The rule is one ``groupBy`` with a ``max_by`` per column, which Spark plans as a
partial (map-side) and a final aggregate around a single shuffle, so a hot key is
reduced to one row per map task before it is shuffled. Columns that a reader does not use
are left out of it, and where the others have a fixed width it needs no sort. The output can
be fed back in as input: merging is associative, commutative and idempotent, so batch boundaries,
arrival order and repeated records do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.tables import TableSpec

SNAPSHOT_SEQ = -1
#: Every change label; the merge carries a label's position here, which has a fixed width.
LABELS = ("inserted", "updated", "deleted")
MERGE_COLUMNS = ["cdc_changed", "cdc_time", "cdc_seq", "cdc_image_seq"]


def stored_columns(spec: TableSpec) -> list[str]:
    return spec.columns + MERGE_COLUMNS


def snapshot_rows(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Snapshot rows in stored form: an image at sequence -1 and no change label."""
    return snapshot.select(
        *[F.col(c).cast(spec.schema[c].dataType).alias(c) for c in spec.columns],
        F.lit(None).cast("string").alias("cdc_changed"),
        F.lit(None).cast("timestamp").alias("cdc_time"),
        F.lit(SNAPSHOT_SEQ).cast("long").alias("cdc_seq"),
        F.lit(SNAPSHOT_SEQ).cast("long").alias("cdc_image_seq"),
    )


def event_rows(events: DataFrame, spec: TableSpec, seq_col: str = "offset") -> DataFrame:
    """Applied change events in stored form.

    ``events`` are decoded, applied events (see ``decode_changes``). An insert, update or
    snapshot read carries an image; a delete carries only its key.
    """
    has_image = F.col("op") != F.lit("d")
    return events.select(
        F.col(spec.key),
        *[F.when(has_image, F.col(c)).alias(c) for c in spec.data_columns],
        F.col("cdc_changed"),
        F.col("cdc_time"),
        F.col(seq_col).cast("long").alias("cdc_seq"),
        F.when(has_image, F.col(seq_col)).cast("long").alias("cdc_image_seq"),
    )


def merge(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Reduce stored-form rows to one stored row per key (hidden deletes included)."""
    labels = F.array(*map(F.lit, LABELS))
    merged = rows.groupBy(spec.key).agg(
        *[F.max_by(c, "cdc_image_seq").alias(c) for c in spec.data_columns],
        F.max("cdc_image_seq").alias("cdc_image_seq"),
        F.max_by(F.array_position(labels, F.col("cdc_changed")), "cdc_seq").alias("_label"),
        F.max_by("cdc_time", "cdc_seq").alias("cdc_time"),
        F.max("cdc_seq").alias("cdc_seq"),
    )
    return merged.select(
        F.col(spec.key),
        *spec.data_columns,
        F.get(labels, F.col("_label") - 1).alias("cdc_changed"),
        "cdc_time",
        "cdc_seq",
        "cdc_image_seq",
    )


def visible(stored: DataFrame) -> DataFrame:
    """Replica rows: keys that have row data (lone deletes stay hidden)."""
    return stored.filter(F.col("cdc_image_seq").isNotNull())


def live_rows(replica: DataFrame) -> DataFrame:
    """Rows readers see: not soft-deleted. Snapshot rows with no label are kept."""
    return replica.filter(~F.col("cdc_changed").eqNullSafe("deleted"))


def replica_view(stored: DataFrame, spec: TableSpec) -> DataFrame:
    """The replica as readers see it: row columns plus cdc_changed and cdc_time."""
    return visible(stored).select(*spec.columns, "cdc_changed", "cdc_time")


def build_replica(
    snapshot: DataFrame | None, events: DataFrame, spec: TableSpec, seq_col: str = "offset"
) -> DataFrame:
    """Stored replica rows from a snapshot and decoded, applied events."""
    rows = event_rows(events, spec, seq_col)
    if snapshot is not None:
        rows = snapshot_rows(snapshot, spec).unionByName(rows)
    return merge(rows, spec)
