"""Document fingerprints by winnowing, in Spark expressions only.

White space is dropped and every run of ``RUN_CHARS`` characters is hashed, so that short texts
and scripts without spaces between words have many runs too. From each window of consecutive
hashes the smallest is kept (the rightmost of equals), with its position. Two texts that share
at least ``RUN_CHARS + WINDOW - 1`` characters in a row therefore always share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import SPACE, bind, read_table, shuffle_partitions

RUN_CHARS = 12
WINDOW = 16
LAST = 2**31 - 1
#: Bytes of text that one task puts in order.
RANGE_BYTES = 64 << 20
#: The bits of a packed value that hold the hash.
HASH_HALF = -(2**32)


def selected(text: Column, run_chars: int = RUN_CHARS, window: int = WINDOW) -> Column:
    """The kept hashes of a text, in order of position, each packed with its position.

    The upper half of a packed value is the hash, the lower half counts positions down, so
    that the smallest value of a window is the smallest hash and of equal hashes the
    rightmost. ``window`` is a power of two: minima of small windows are combined into those
    of wider ones. Positions count characters other than white space. Texts with fewer of them
    than a run give one hash of all; texts with none give none.
    """
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), F.lit(SPACE + "+"), F.lit(""))
    # One pass finds the run that starts at every character.
    runs = F.when(F.char_length(plain) > run_chars, F.regexp_extract_all(plain, F.lit(f"(?s)(?=(.{{{run_chars}}}))."), F.lit(1))).when(plain != "", F.array(plain))
    last = F.lit(LAST).cast("long")
    packed = F.transform(runs, lambda run, i: F.xxhash64(run).bitwiseAND(F.lit(HASH_HALF)).bitwiseOR(last - i))

    def joined(step: int, times: int):
        """Minima of windows that are ``times`` as wide (cut short at the end)."""
        return lambda p: F.transform(p, lambda least, i: F.least(least, *[F.get(p, i + k * step) for k in range(1, times)]))

    minima = packed
    step = 1
    while step < window:
        times = min(4, window // step)
        minima = bind(minima, joined(step, times))
        step *= times
    whole_windows = bind(minima, lambda m: F.slice(m, 1, F.greatest(F.size(m) - window + 1, F.lit(1))))
    return F.coalesce(F.array_distinct(whole_windows), F.array().cast("array<bigint>"))


def positions(kept: Column) -> Column:
    """(position, hash) of each kept hash."""
    return F.transform(
        kept,
        lambda p: F.struct((F.lit(LAST) - p.bitwiseAND(F.lit(LAST))).cast("int").alias("position"), F.shiftrightunsigned(p, 32).alias("hash")),
    )


def written(kept: Column) -> Column:
    """A fingerprint as text: position and hash, both hexadecimal, of each kept hash."""
    return F.array_join(F.transform(positions(kept), lambda p: F.concat_ws(":", F.hex(p.getField("position")), F.hex(p.getField("hash")))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of all hashes of two fingerprints that both hold (1 if neither has any)."""
    left, right = (F.transform(x, lambda p: F.shiftright(p, 32)) for x in (a, b))
    either = F.size(F.array_union(left, right))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / F.greatest(either, F.lit(1)))


def with_following(rows: DataFrame, key: str, tie: str, add: dict[str, Column]) -> DataFrame:
    """Add the columns ``add``, then ``following``: the next row (a struct) in order of ``key``
    then ``tie`` (a text); the last gets the first.

    Rows are dealt into ranges of the key, cut at quantiles, and each range is sorted by
    itself; their number follows from the size of the texts. ``add`` is computed behind the
    shuffle. Only the last row of a range needs the first one of the next range, and those
    are one row per range.
    """
    spark = rows.sparkSession
    size = rows.agg(F.sum(F.octet_length(tie))).first()[0] or 0
    ranges = max(shuffle_partitions(spark), size // RANGE_BYTES)
    place = F.coalesce(F.col(key), F.lit(-(2**63)))
    fractions = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = rows.agg(F.percentile_approx(key, fractions, 10 * ranges)).first()[0] or []
    cuts = F.lit(sorted(set(cuts))).cast("array<bigint>")
    steps = F.lit([2**i for i in reversed(range(ranges.bit_length()))])
    # Binary search for the number of cuts below the key.
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) < place, at + step).otherwise(at))
    placed = rows.withColumns({"_place": place, "_bucket": bucket})
    row = F.struct(*rows.columns, *add).alias("_row")
    dealt = placed.repartition(ranges, "_bucket").withColumns(add).select(row, "_place", F.col(tie).alias("_tie"), "_bucket")

    least = placed.groupBy("_bucket").agg(F.min("_place").alias("_place"))
    heads = (
        placed.join(F.broadcast(least), ["_bucket", "_place"])  # one row per range
        .withColumns(add)
        .select(row, F.col(tie).alias("_tie"), "_bucket")
        .groupBy("_bucket").agg(F.min_by("_row", "_tie").alias("_head"))
    )
    around = Window.orderBy("_bucket")
    first = F.first("_head").over(around.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    heads = heads.select("_bucket", F.coalesce(F.lead("_head").over(around), first).alias("_head"))
    inside = Window.partitionBy("_bucket").orderBy("_place", "_tie")
    return (
        dealt.withColumn("_next", F.lead("_row").over(inside))
        .join(heads, "_bucket")
        .select("_row.*", F.coalesce("_next", "_head").alias("following"))
    )


def half_replaced(text: Column, other: Column) -> Column:
    """The last half of a text replaced by as many code points from the start of another."""
    chars = F.char_length(text)
    half = F.floor(chars / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), chars - half), F.substring(other, F.lit(1), half))


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it holds up when half the text is replaced.

    ``near_edited`` compares a document with itself after its last half was replaced by the
    start of the next document; ``near_next`` compares it with that next document. A null
    text counts as empty.
    """
    texts = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_following(texts, "doc_id", "text", {"kept": selected(F.col("text"))}).withColumn("edited", half_replaced(F.col("text"), F.col("following.text")))
    compared = pairs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "kept",
        selected(F.col("edited")).alias("edited_kept"),
        F.col("following.kept").alias("next_kept"),
    )
    return compared.select(
        "doc_id", "n_chars", "edited_sha256",
        written(F.col("kept")).alias("fingerprint"), written(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"), likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )
