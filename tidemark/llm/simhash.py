"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the bit counts of its four 16-bit segments. The Manhattan
distance of two embeddings never exceeds the number of differing bits, so fingerprints
within ``MAX_BITS`` = 3 bits have embeddings within distance 3, and at least one segment
is equal as a whole. Candidates therefore meet in a grid: one axis is the equal segment,
the other the bit count of the remaining segments in cells wider than the distance, and a
fingerprint near a cell's upper edge is also entered in the next cell. In a cell the
Manhattan distance excludes most pairs and the differing bits of the rest are counted.

A cell passes on one link per fingerprint at most (a spanning forest), never all pairs. Cells
of many fingerprints are cut into blocks, and every two blocks are compared in a task of
their own. Equal fingerprints are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import group_numbers, in_block_pairs, pick, read_table, text_id, whole_groups
from tidemark.operators.components import connected_components
from tidemark.workspace import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
CELL_WIDTH = 8
BLOCK_ROWS = 4096
#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint (as a signed number) of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set in over
    half of the shingles' hashes, repeats included. Fewer words than a shingle make one; a
    null or wordless text gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    bits, total = np.zeros(64, np.int64), len(last)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, SHINGLES_AT_ONCE):
        upto = last[at : at + SHINGLES_AT_ONCE].tolist()
        hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts[at : at + len(upto)].tolist(), upto)], dtype="<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column) -> Column:
    """SimHash of a text column."""

    @F.pandas_udf("long")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t) for t in texts], dtype="int64")

    return mark(text)


def grid(nodes: DataFrame) -> DataFrame:
    """Each fingerprint ``id`` with the cells (``segment``, ``value``, ``cell``) that it enters."""
    segments = F.array(*[
        F.struct(
            F.lit(k).alias("segment"),
            F.shiftrightunsigned("id", k * SEGMENT_BITS).bitwiseAND(F.lit(2**SEGMENT_BITS - 1)).cast("int").alias("value"),
        )
        for k in range(SEGMENTS)
    ])
    rest = F.bit_count("id") - F.bit_count("value")
    own = F.floor(rest / CELL_WIDTH).cast("int")
    cells = F.when(rest % CELL_WIDTH >= CELL_WIDTH - MAX_BITS, F.array(own, own + 1)).otherwise(F.array(own))
    return nodes.select("id", F.inline(segments)).select("id", "segment", "value", F.explode(cells).alias("cell"))


def _segment_counts(ids: np.ndarray) -> np.ndarray:
    return np.bitwise_count(ids.view(np.uint16).reshape(-1, SEGMENTS)).astype(np.int8)


def near_in_groups(ids: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (positions) within ``MAX_BITS`` bits and one group; ``group`` is sorted.

    Row i is compared with row i + 1, i + 2 ... of its group, all groups at a time.
    """
    counts = _segment_counts(ids)
    at = np.arange(len(ids) - 1)
    for step in range(1, len(ids)):
        at = at[: np.searchsorted(at, len(ids) - step)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            return
        near = at[np.abs(counts[at] - counts[at + step]).sum(axis=1) <= MAX_BITS]
        near = near[np.bitwise_count((ids[near] ^ ids[near + step]).view(np.uint64)) <= MAX_BITS]
        if len(near):
            yield near, near + step


def spanning_links(ids: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each row the smallest position that links reach from it within its group."""
    root = np.arange(len(ids))
    for a, b in near_in_groups(ids, group):
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def links(nodes: DataFrame) -> DataFrame:
    """Links (src, dst) that join all fingerprints ``id`` connected by near pairs."""
    keys = ["segment", "value", "cell"]
    tasks = [*keys, "_a", "_b"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, tasks, 4 * BLOCK_ROWS):
            ids = rows["id"].to_numpy().astype(np.int64)
            root = spanning_links(ids, group_numbers(rows, tasks))
            apart = root != np.arange(len(root))
            yield pd.DataFrame({"src": ids[apart], "dst": ids[root[apart]]})

    dealt = in_block_pairs(grid(nodes), keys, F.col("id"), BLOCK_ROWS).repartition(*tasks).sortWithinPartitions(*tasks, "id")
    return dealt.mapInPandas(join, "src long, dst long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, ``text_id`` (hash of the text), ``fp`` and ``component_id`` of each document.

    ``component_id`` is the smallest doc_id that links reach (null only if all of them are null).
    Repeated rows are kept.
    """
    marked = stored(documents.select("doc_id", text_id().alias("text_id"), fingerprint(F.col("text")).alias("fp")), "simhash")
    nodes = stored(marked.select(F.col("fp").alias("id")).distinct(), "simhash-nodes")
    component = connected_components(nodes, links(nodes)).withColumnRenamed("id", "fp")
    smallest = marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).join(component, "fp")
    named = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return marked.join(component.join(named, "component"), "fp").select("doc_id", "text_id", "fp", "component_id", "component")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of repeated rows one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("first")
    kept = near_duplicates(documents).groupBy("component").agg(first).select("first.doc_id", "first.text_id")
    return pick(documents, kept)


def group_near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
