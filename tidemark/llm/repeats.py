"""Remove passages that occur more than once, by a family of sorted suffix indexes.

A passage repeats if the same ``MIN_BYTES`` bytes start at two places of the corpus. Indexing
every suffix would multiply the corpus, so suffixes are sampled: of the positions within
``SPREAD`` bytes of a window's start, the one with the smallest hash is its anchor. Equal
windows have equal anchors, so the suffixes at their anchors share at least
``MIN_BYTES - SPREAD + 1`` bytes. Those bytes are the suffix's key: its first three bytes,
then a hash of all of them. A *cell* is an anchor with the run of windows that chose it.

A batch's keys are sorted into an array of their own. It is merge-scanned against each array
that exists (level): both are read in order, side by side, and keys that occur in both are
possible repeats. Levels of equal size are then merged, also in one pass over both, so each
key is rewritten a logarithmic number of times. All arrays are cut into the same hash buckets,
so neither scans nor merges shuffle them, and hold a key once, however often it occurs.

Cells that share a key are compared exactly. Where all of them agree from their first window
to their last, every window repeats. Otherwise one cell of each kind sends its bytes to the
others with that key, and windows are compared one by one through 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import group_numbers, in_block_pairs, read_table, shuffle_partitions, whole_groups
from tidemark.workspace import delete_own_path, new_work_dir, stored

MIN_BYTES = 400
SPREAD = 300
#: Windows of a text that are hashed at a time.
PIECE = 1 << 20
#: Kinds of cells with one key that are compared in one task.
BLOCK_ROWS = 4096
#: Texts that hold repeats are found again by this many hash slots, a broadcast of fixed size.
SLOTS = 1 << 20
BATCHES = 4

MULTIPLIER = 0xD1342543DE82EF95
MIX = np.uint64(0x9E3779B97F4A7C15)
TEXT = ["text_id", "n_bytes"]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64, and a code for each byte."""

    def powers(base: int) -> np.ndarray:
        out = np.ones(PIECE + 2 * MIN_BYTES, np.uint64)
        done = 1
        while done < len(out):
            more = min(done, len(out) - done)
            out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        return out

    codes = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
    return powers(MULTIPLIER), powers(pow(MULTIPLIER, -1, 1 << 64)), codes | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any stretch of up to PIECE + MIN_BYTES bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down, codes = _tables()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + length] - self.sums[start]) * self.down[start])


def cells(data: bytes) -> Iterator[dict[str, np.ndarray]]:
    """Cells of one text: ``key``, ``kind`` (hash of all bytes that its windows cover),
    ``first`` (start of the first window) and ``windows`` (their number)."""
    for at in range(0, len(data) - MIN_BYTES + 1, PIECE):
        piece = np.frombuffer(data, np.uint8, min(PIECE + MIN_BYTES - 1, len(data) - at), at)
        starts = len(piece) - MIN_BYTES + 1
        grams = np.ndarray((starts + SPREAD - 1,), "<u8", piece, strides=(1,)) * MIX
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < SPREAD:
            step = min(width, SPREAD - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        windows = np.diff(np.append(first, starts))
        anchor, hashes = anchors[first], Hashes(piece)
        order = sum(piece[anchor + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(3))
        key = order | (hashes.of(anchor, MIN_BYTES - SPREAD + 1) >> np.uint64(24))
        kind = hashes.of(first, windows + MIN_BYTES - 1) ^ _mixed((anchor - first).astype(np.uint64))
        yield {
            "key": (key ^ np.uint64(1 << 63)).view(np.int64),  # signed order is then the bytes' order
            "kind": kind.view(np.int64),
            "first": (first + at).astype(np.int64),
            "windows": windows.astype(np.int32),
        }


def text_cells(texts: DataFrame) -> DataFrame:
    """The cells of every text, with the text's id."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, text_id, n_bytes in zip(batch["text"], batch["text_id"], batch["n_bytes"]):
                out += [pd.DataFrame(c).assign(text_id=text_id, n_bytes=n_bytes) for c in cells(text.encode())]
                if len(out) >= 1000:
                    yield pd.concat(out, ignore_index=True)
                    out = []
            if out:
                yield pd.concat(out, ignore_index=True)

    long_enough = texts.filter(F.col("n_bytes") >= MIN_BYTES).select("text", *TEXT)
    return long_enough.mapInPandas(cut, "key long, kind long, first long, windows int, text_id long, n_bytes long")


class SuffixIndex:
    """Levels of sorted suffix keys, each holding twice as many batches as the one after it.

    A level is a table of distinct keys, bucketed and sorted by key, in a folder that the
    index made. Only its name is in the session's catalog; ``close`` removes both.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = shuffle_partitions(spark)
        self.levels: list[tuple[int, str, str]] = []
        self.shared: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Sort in the keys of a batch of cells, and note those that it shares with itself or a level."""
        counted = stored(batch.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "batch-keys")
        older = [self.spark.table(name) for _, name, _ in self.levels]
        self._put(1, counted.select("key").repartition(self.buckets, "key"))
        new = self.spark.table(self.levels[-1][1])
        scans = [new.join(level.hint("merge"), "key", "left_semi") for level in older]
        self.shared.append(stored(_union([counted.filter("n > 1").select("key"), *scans]), "shared-suffixes"))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            size, *_ = self.levels[-1]
            pair = [self.levels.pop(), self.levels.pop()]
            one, other = (self.spark.table(name) for _, name, _ in pair)
            self._put(2 * size, one.join(other.hint("merge"), "key", "full_outer"))
            self._drop(pair)

    def _put(self, size: int, keys: DataFrame) -> None:
        path = new_work_dir(self.spark, f"suffixes-{size}")
        name = path.rpartition("/")[2].replace("-", "_")
        keys.write.bucketBy(self.buckets, "key").sortBy("key").option("path", path).saveAsTable(name)
        self.levels.append((size, name, path))

    def _drop(self, levels: list[tuple[int, str, str]]) -> None:
        for _, name, path in levels:
            self.spark.sql(f"DROP TABLE {name}")
            delete_own_path(self.spark, path)

    def close(self) -> DataFrame:
        """Remove the levels; return the keys that occur more than once."""
        self._drop(self.levels)
        self.levels = []
        return _union(self.shared).distinct()


def repeated_cells(cells_: DataFrame, shared: DataFrame) -> DataFrame:
    """Cells of the shared keys: one row per key and kind, with ``n`` (how often it occurs),
    ``place`` (one place where it does) and ``kinds`` (of its key)."""
    place = F.struct(*TEXT, "first", "windows")
    merged = cells_.groupBy("key", "kind").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    rows = stored(merged.join(shared, "key", "left_semi"), "shared-cells")
    return rows.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")), "key")


def _union(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row for each distinct text that ``wanted`` names, and few others.

    Only the hash slots of the wanted texts are broadcast, ``SLOTS`` numbers at most.
    """
    slot = F.pmod("text_id", F.lit(SLOTS)).cast("int").alias("slot")
    slots = wanted.select(slot).distinct()
    return texts.select("*", slot).join(F.broadcast(slots), "slot", "left_semi").select("text", *TEXT).dropDuplicates(TEXT)


def repeated_windows(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``start`` to ``end`` (exclusive): the windows of each key and kind that occur elsewhere,
    counted from the cell's first window."""
    whole = candidates.filter("kinds = 1").select("key", "kind", F.lit(0).alias("start"), F.col("place.windows").alias("end"))
    unsure = candidates.filter("kinds > 1").select("key", "kind", (F.col("n") > 1).alias("twice"), "place.*")
    places = unsure.groupBy(*TEXT).agg(F.collect_list(F.struct("key", "kind", "twice", "first", "windows")).alias("cells"))

    def excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, own in zip(batch["text"], batch["cells"]):
                data = text.encode()
                rows = pd.DataFrame.from_records([c if isinstance(c, dict) else c.asDict() for c in own])
                rows["bytes"] = [data[f : f + w + MIN_BYTES - 1] for f, w in zip(rows.pop("first"), rows.pop("windows"))]
                yield rows

    sent = texts_of(texts, places).join(places, TEXT).mapInPandas(excerpts, "key long, kind long, twice boolean, bytes binary")
    tasks = ["key", "_a", "_b"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, tasks, BLOCK_ROWS):
            lengths = rows["bytes"].map(len).to_numpy() - MIN_BYTES + 1
            row = np.repeat(np.arange(len(rows)), lengths)
            window = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            hashes = np.concatenate(list(_window_hashes(rows["bytes"])))
            hashes ^= _mixed(group_numbers(rows, tasks).astype(np.uint64) + np.uint64(1))[row]
            _, same = np.unique(hashes, return_inverse=True)
            found = np.bincount(same, weights=1 + rows["twice"].to_numpy()[row])[same] > 1
            # Runs of repeated windows within a row.
            edge = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (found[1:] != found[:-1])))
            upto = window[np.append(edge[1:], len(row)) - 1] + 1
            edge, upto = edge[found[edge]], upto[found[edge]]
            some = rows.iloc[row[edge]]
            yield pd.DataFrame({"key": some["key"].to_numpy(), "kind": some["kind"].to_numpy(), "start": window[edge], "end": upto})

    dealt = in_block_pairs(stored(sent, "excerpts"), ["key"], F.col("kind"), BLOCK_ROWS).repartition(*tasks).sortWithinPartitions(*tasks)
    return whole.unionByName(dealt.mapInPandas(compare, "key long, kind long, start int, end int"))


def _window_hashes(excerpts: pd.Series) -> Iterator[np.ndarray]:
    """Hash of every window of each excerpt, many excerpts at a time."""
    held, size = [], 0
    for i, data in enumerate(excerpts):
        held.append(data)
        size += len(data)
        if size > PIECE // 2 or i == len(excerpts) - 1:
            joined = np.frombuffer(b"".join(held), np.uint8)
            ends = np.cumsum([len(x) for x in held])
            starts = np.concatenate([np.arange(e - len(x), e - MIN_BYTES + 1) for e, x in zip(ends, held)])
            yield Hashes(joined).of(starts, MIN_BYTES)
            held, size = [], 0


def with_text_id(documents: DataFrame) -> DataFrame:
    """doc_id, text (null: empty), and the text's id: a 64-bit hash and its length in bytes."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"), F.octet_length(text).cast("long").alias("n_bytes"))


def repeated_spans(texts: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``spans`` (array of start, end in bytes; they may overlap) of each text with repeats."""
    found = stored(text_cells(texts), "cells")
    index = SuffixIndex(texts.sparkSession)
    for i in range(batches):
        index.add(found.filter(F.pmod(F.xxhash64("text_id"), F.lit(batches)) == i))
    repeats = stored(repeated_windows(texts, repeated_cells(found, index.close())), "repeated-windows")
    start = F.col("first") + F.col("start")
    return (
        found.join(repeats, ["key", "kind"])
        .select(*TEXT, F.struct(start.alias("start"), (F.col("first") + F.col("end") + MIN_BYTES - 1).alias("end")).alias("span"))
        .groupBy(*TEXT).agg(F.collect_set("span").alias("spans"))
    )


def cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside all spans, and the spans with those that touch or overlap joined."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    edges = [0, *(e for run in runs for e in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), runs


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, ``kept`` (null where nothing was removed), ``kept_sha256`` and ``removed``
    (runs of bytes) of each document.

    All copies of a repeated passage go, also within one document. Repeated rows are copies.
    Null and short texts stay as they are.
    """
    texts = with_text_id(documents)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [cut(t.encode(), [(s["start"], s["end"]) for s in own]) for t, own in zip(batch["text"], batch["spans"])]
            yield batch[TEXT].assign(
                kept=[k for k, _ in out],
                _sha=[hashlib.sha256(k).hexdigest() for k, _ in out],
                removed=[[{"start": s, "end": e} for s, e in runs] for _, runs in out],
            )

    spans = stored(repeated_spans(texts), "repeated-spans")
    schema = "text_id long, n_bytes long, kept binary, _sha string, removed array<struct<start:long,end:long>>"
    changed = texts_of(texts, spans).join(spans, TEXT).mapInPandas(remove, schema)
    whole = texts.select("doc_id", *TEXT, F.sha2("text", 256).alias("_whole"))
    return whole.join(changed, TEXT, "left").select("doc_id", "n_bytes", "kept", F.coalesce("_sha", "_whole").alias("kept_sha256"), "removed")


def strip_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 repeated bytes are gone."""
    runs = F.coalesce("removed", F.array())
    length = F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r.getField("end") - r.getField("start"))
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size(runs).cast("long").alias("n_spans"), "kept_sha256", (F.col("n_bytes") - length).alias("n_kept")
    )
