"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by hash into one endless stream of words, read as
often as its slots ask. The stream is cut into blocks of equal length. Slots of the mix
are points of the golden-ratio sequence, mapped through the cumulative targets of the
sources: every stretch of the mix then holds each source in nearly its exact share. The
n-th slot that falls to a source takes the n-th block of its stream, so the schedule decides
how much of each source, and of each document, is taken.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, fixed, pick, read_table, root_of, running_totals, shuffle_partitions, text_id

GOLDEN = (math.sqrt(5) - 1) / 2
#: Blocks are shortened for the sake of small sources only up to so many slots.
FINE_SLOTS = 1 << 24


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order (null last) get the weights in turn. Together they share
    ``share`` times all words. No source gives more than ``most`` times its own; what lies
    beyond is shared among the others by weight, until none is above. If all reach that
    limit, the rest stays untaken.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def slot_sources(spark: SparkSession, slots: int, shares: Sequence[float]) -> DataFrame:
    """(slot, source number): which source each of the mix's slots falls to.

    Each point of the golden-ratio sequence is looked up in the running sums of the shares,
    so every stretch of slots holds each source in nearly its exact share.
    """
    edges = list(accumulate(shares))[:-1]
    turn = F.col("id") * F.lit(GOLDEN)
    below = F.filter(F.lit(edges).cast("array<double>"), lambda e: e <= turn - F.floor(turn))
    return spark.range(slots).select(F.col("id").alias("slot"), F.size(below).alias("source_no"))


def ranked_slots(slots: DataFrame, number: int) -> DataFrame:
    """Add ``rank``: how many earlier slots fell to the same source."""
    dealt = slots.select("*", (F.col("slot") / root_of(number)).cast("long").alias("_chunk"), F.lit(1).alias("_one"))
    return running_totals(dealt, ["source_no"], "_chunk", ["slot"], {"rank": "_one"}).select("source_no", "rank", "slot")


def block_length(targets: Sequence[float], most: int) -> int:
    """Words of a block: ``most``, or less where a source is small.

    A source's slots differ from its share by a few blocks, so the smallest target is cut
    into a thousand blocks, unless the whole mix would then have more than ``FINE_SLOTS``.
    """
    least, total = min(t for t in targets if t > 0), sum(targets)
    return min(most, max(1, int(least / 1000), int(total / FINE_SLOTS)))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 2048,
) -> tuple[DataFrame, DataFrame]:
    """Documents with their sizes and targets, and the pieces of them that make up the mix.

    ``documents`` has doc_id, source and size (words). The first result adds ``row_id``,
    ``source_size`` and ``target``. The second has one row per document and block: ``slot``
    (place in the mix), ``row_id``, ``start`` (first word within the document), ``length``.
    A document is repeated only after its whole source has been read, and no source gives
    more than ``most`` times its own words. A few numbers per source pass through the
    driver: sources are what a mix is configured by, not data that grows. Order depends on
    ids and sizes alone, so reruns agree.
    """
    spark = documents.sparkSession
    rows = fixed(documents.withColumn("size", F.col("size").cast("long")).withColumn("row_id", F.monotonically_increasing_id()))
    found = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["source"]: r["words"] for r in found}
    targets = source_targets(sizes, weights, share, most)
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    total = sum(targets.values())
    block = block_length(list(targets.values()), block_words) if total else block_words
    number = math.ceil(total / block)
    slots = slot_sources(spark, number, [targets[s] / total for s in order] if total else [])
    own = {r["source_no"]: r["count"] for r in slots.groupBy("source_no").count().collect()}
    table = spark.createDataFrame(
        [(i, s, sizes[s], float(targets[s]), min(own.get(i, 0) * block, int(most * sizes[s]))) for i, s in enumerate(order)],
        "source_no int, _source string, source_size long, target double, _goal long",
    )
    # One row per source.
    known = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    goal = F.col("_goal")
    chunks = root_of(sum(r["n"] for r in found))
    mixed = F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col("size"))
    stream = running_totals(
        known.filter("size > 0").withColumn("_hash", mixed).withColumn("_chunk", F.pmod("_hash", F.lit(chunks))),
        ["source_no"], "_chunk", ["_hash", "doc_id", "size"], {"_before": "size"},
    )
    passes = F.sequence(F.lit(0).cast("long"), F.ceil(goal / F.col("source_size")) - 1)
    read = (
        stream.filter(goal > 0)
        .withColumn("_pass", F.explode(passes))
        .withColumn("_from", F.col("_pass") * F.col("source_size") + F.col("_before"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), goal))
        .filter("_to > _from")
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("_from") / block), F.floor((F.col("_to") - 1) / block))))
    )
    low = F.greatest("_from", F.col("rank") * block)
    pieces = read.select(
        "source_no", "rank", "row_id",
        (low - F.col("_from")).alias("start"),
        (F.least(F.col("_to"), (F.col("rank") + 1) * block) - low).alias("length"),
    )
    placed = pieces.join(ranked_slots(slots, number), ["source_no", "rank"])
    return known.drop("_goal"), placed.select("slot", "row_id", "start", "length")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and where it first takes them.

    ``first_slot`` is the document's earliest place in the mix. A null text has no words and
    is never taken; its place is null.
    """
    documents = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    known, pieces = mix_sources(documents)
    taken = pieces.groupBy("row_id").agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
    return known.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as whole documents, in the order of its slots.

    A document is read once for each time that the mix takes its first word, so at most
    twice. Repeated rows count as one document; texts without words aren't taken.
    """
    rows = documents.select("doc_id", text_id().alias("text_id"), "source", word_count(F.col("text")).alias("size"))
    known, pieces = mix_sources(rows.dropDuplicates(["doc_id", "text_id"]))
    reads = pieces.filter("start = 0").join(known, "row_id").select("doc_id", "text_id", F.col("slot").alias("_slot"))
    ordered = pick(documents, reads).repartitionByRange(shuffle_partitions(documents.sparkSession), "_slot")
    return ordered.sortWithinPartitions("_slot").drop("_slot")
