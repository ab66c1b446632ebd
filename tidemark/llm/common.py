"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.workspace import checkpoint_root

#: White space is exactly the six ASCII characters space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fixed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` that keeps its partitions."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``.

    Without this the optimiser may copy an expensive expression into every place (and every
    loop of a higher-order function) that refers to it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def collect_steps(items: Column, start: Column, element: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Fold an array and collect what each step gives: ``step(state, item)`` returns the next
    state and an array of ``element`` values.

    Appending copies an array, so one long result would cost the square of its length. The
    items are taken in blocks of about the square root of their number instead, and the
    blocks' results are joined once.
    """
    none = F.array().cast(f"array<{element}>")

    def one(folded: Column, item: Column) -> Column:
        state, found = step(folded.getField("state"), item)
        return F.struct(state.alias("state"), F.concat(folded.getField("found"), found).alias("found"))

    def block(folded: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(folded.getField("state").alias("state"), none.alias("found")), one)
        so_far = folded.getField("found")
        return bind(
            inner, lambda r: F.struct(r.getField("state").alias("state"), F.concat(so_far, F.array(r.getField("found"))).alias("found"))
        )

    def blocks(all_: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(all_))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.ceil(F.size(all_) / length).cast("int") - 1), lambda i: F.slice(all_, i * length + 1, length))

    first = F.struct(start.alias("state"), F.array().cast(f"array<array<{element}>>").alias("found"))
    return bind(items, lambda all_: F.when(F.size(all_) > 0, F.flatten(F.aggregate(blocks(all_), first, block).getField("found"))).otherwise(none))


def root_of(rows: int) -> int:
    """About the square root of a row count: so many chunks of so many rows each."""
    return max(1, math.isqrt(max(rows, 0)))


def running_totals(rows: DataFrame, group: list[str], chunk: str, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``{new column: value column}``, the sum of the values of all earlier rows.

    Rows of a group are ordered by ``chunk``, then by ``order``. Each chunk's total is summed
    first, totals are accumulated over chunks (one narrow row per chunk), and only the rows
    of one chunk are sorted together. So a group holding most of the table is still spread
    over many tasks.
    """
    keys = [*group, chunk]
    sums = rows.groupBy(*keys).agg(*[F.sum(v).alias(f"_{c}_sum") for c, v in totals.items()])
    over_chunks = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, *[F.coalesce(F.sum(f"_{c}_sum").over(over_chunks), F.lit(0)).alias(f"_{c}_start") for c in totals])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, keys).select(
        *rows.columns,
        *[(F.col(f"_{c}_start") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(c) for c, v in totals.items()],
    )


def in_block_pairs(rows: DataFrame, keys: list[str], identity: Column, most: int) -> DataFrame:
    """Add ``_a`` and ``_b`` so that rows of a key are compared in tasks of bounded size.

    A key of up to ``most`` rows stays whole. A larger one is cut into blocks, and each row is
    repeated so that every two blocks, and so every two rows, share one (key, _a, _b).
    """
    large = rows.groupBy(*keys).count().filter(F.col("count") > most)
    blocks = F.coalesce(F.ceil(2 * F.col("count") / most), F.lit(1)).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(F.least("_own", other).alias("_a"), F.greatest("_own", other).alias("_b"))
    )
    split = rows.join(large, keys, "left").select(*rows.columns, blocks.alias("_blocks"), F.pmod(F.xxhash64(identity), blocks).cast("int").alias("_own"))
    return split.select(*rows.columns, F.inline(pairs))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int) -> Iterator[pd.DataFrame]:
    """Join sorted batches into frames of about ``rows`` rows that never cut a group of ``keys``."""
    held: list[pd.DataFrame] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        all_ = pd.concat(held, ignore_index=True)
        # The last group may go on in the next batch.
        last = int((all_[keys] == all_[keys].iloc[-1]).all(axis=1).to_numpy().argmax())
        if last:
            yield all_.iloc[:last]
        held = [all_.iloc[last:]]
        count = len(all_) - last
    if count:
        yield pd.concat(held, ignore_index=True)


def group_numbers(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """0, 1, 2 ... for the groups of sorted, non-empty rows."""
    new = np.zeros(len(rows), bool)
    for k in keys:
        own = rows[k].to_numpy()
        new[1:] |= own[1:] != own[:-1]
    return np.cumsum(new)


def text_id() -> Column:
    """Hash that tells texts of one doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def pick(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents that ``chosen`` (doc_id, text_id and any other columns) names, once for
    each of its rows, with the columns of ``documents`` and those others.

    Repeated rows of ``documents`` count as one.
    """
    row = documents.select(F.struct(*documents.columns).alias("_row"), F.col("doc_id").alias("_doc"), text_id().alias("_text"))
    named = chosen.withColumnsRenamed({"doc_id": "_chosen_doc", "text_id": "_chosen_text"})
    same = F.col("_doc").eqNullSafe(F.col("_chosen_doc")) & (F.col("_text") == F.col("_chosen_text"))
    found = row.dropDuplicates(["_doc", "_text"]).join(named, same)
    return found.select("_row.*", *[c for c in chosen.columns if c not in ("doc_id", "text_id")])
