"""Nearest neighbours by inner product, through one small-world graph per shard.

Each shard of vectors gets a hierarchical navigable small-world graph, kept as flat arrays of
neighbour positions. Vectors enter the graph in batches that grow with it; the members of a
batch are searched together, one matrix operation per step. Queries walk every shard's graph
and the shards' results are merged. Shards and blocks of queries have bounded sizes.

A shard holds vectors of similar length only. The graph needs them filled up to one length, and
beside a far longer vector the filling would drown all differences.

Equal vectors are one member of a graph, which carries their smallest ids. Copies of their own
would fill each other's links and every search near them.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, root_of
from tidemark.workspace import stored

SHARD_ROWS = 8192
QUERY_ROWS = 1024
LINKS = 16
BUILD_WIDTH, SEARCH_WIDTH = 64, 160
#: Lengths in one shard differ by this factor at most.
LENGTH_RATIO = 4
#: A batch of new vectors is at most this share of the graph that it enters.
BATCH_SHARE = 8


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length whose Euclidean order is that of the inner product.

    One more coordinate fills each vector up to the longest one's length. All are scaled to fit
    single precision.
    """
    vectors = vectors / np.abs(vectors).max(initial=np.finfo(float).tiny)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    fill = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))
    return np.hstack([vectors, fill[:, None]])


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one graph layer for many queries at once.

    ``links`` has a row of neighbour positions (-1: none) per vector and ``entry`` the start
    position of each query. Returns the ``width`` nearest positions found (-1: none) and
    their similarities, nearest first.
    """
    n = len(queries)
    rows = np.arange(n)
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for "none"
    seen[:, -1] = True
    seen[rows, entry] = True
    best = np.full((n, width), -1)
    near = np.full((n, width), -np.inf)
    done = np.ones((n, width), bool)
    best[:, 0], near[:, 0], done[:, 0] = entry, np.einsum("ij,ij->i", queries, vectors[entry]), False
    live = rows
    while len(live):
        open_ = np.where(done[live], -np.inf, near[live])
        pick = open_.argmax(axis=1)
        going = open_[np.arange(len(live)), pick] > -np.inf
        live, pick = live[going], pick[going]
        if not len(live):
            break
        done[live, pick] = True
        found = links[best[live, pick]]
        fresh = ~seen[live[:, None], found]
        seen[live[:, None], found] = True
        scores = np.einsum("ijk,ik->ij", vectors[found], queries[live])
        scores[~fresh] = -np.inf
        all_near = np.hstack([near[live], scores])
        order = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[live] = np.take_along_axis(all_near, order, axis=1)
        best[live] = np.take_along_axis(np.hstack([best[live], np.where(fresh, found, -1)]), order, axis=1)
        done[live] = np.take_along_axis(np.hstack([done[live], ~fresh]), order, axis=1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(best, order, axis=1), np.take_along_axis(near, order, axis=1)


def diverse(vectors: np.ndarray, of: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates (nearest first): those nearer to the vector than
    to any candidate already chosen, then the nearest of the rest."""
    n, width = found.shape
    some = vectors[found]
    chosen = np.zeros((n, width), bool)
    covered = near == -np.inf
    none = covered.copy()
    for k in range(width):
        take = ~covered[:, k] & (chosen.sum(axis=1) < most)
        chosen[:, k] = take
        if take.any():
            between = np.einsum("ijk,ik->ij", some[take, k + 1 :], some[take, k])
            covered[take, k + 1 :] |= between > near[take, k + 1 :]
    rank = np.where(chosen, 0, np.where(none, 2, 1)) * width + np.arange(width)
    order = np.argsort(rank, axis=1)[:, :most]
    out = np.full((n, most), -1)
    out[:, : order.shape[1]] = np.where(np.take_along_axis(none, order, axis=1), -1, np.take_along_axis(found, order, axis=1))
    return out


def build(vectors: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers of a small-world graph, the sparsest first: (members, links between members).

    Each layer holds about a ``LINKS``-th of the members of the one below it; the bottom one
    holds all. Links are positions in ``members``, twice ``LINKS`` of them at most.
    """
    n = len(vectors)
    order = np.random.default_rng(seed).permutation(n)
    sizes = [n]
    while sizes[-1] > 2 * LINKS:
        sizes.append(math.ceil(sizes[-1] / LINKS))
    return [(order[:size], layer(vectors[order[:size]])) for size in reversed(sizes)]


def layer(vectors: np.ndarray) -> np.ndarray:
    n, most = len(vectors), 2 * LINKS
    links = np.full((n, most), -1)
    first = min(n, 4 * LINKS)
    done = 0
    while done < n:
        upto = first if not done else min(n, done + max(LINKS, done // BATCH_SHARE), done + QUERY_ROWS)
        new = np.arange(done, upto)
        width = min(BUILD_WIDTH, upto)
        if done:
            start = (vectors[new] @ vectors[: min(done, 64)].T).argmax(axis=1)
            found, near = walk(vectors[:done], links[:done], vectors[new], start, width)
        else:
            near = vectors[new] @ vectors[new].T
            np.fill_diagonal(near, -np.inf)
            found = np.argsort(-near, axis=1, kind="stable")[:, :width]
            near = np.take_along_axis(near, found, axis=1)
        links[new, :LINKS] = diverse(vectors, new, found, near, LINKS)
        add_back(vectors, links, new)
        done = upto
    return links


def add_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the neighbours of new vectors back to them; keep a diverse choice where it's full."""
    most = links.shape[1]
    source = np.repeat(new, LINKS)
    target = links[new, :LINKS].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    which, begin, count = np.unique(target, return_index=True, return_counts=True)
    for lo in range(0, len(which), QUERY_ROWS):
        own, b, c = which[lo : lo + QUERY_ROWS], begin[lo : lo + QUERY_ROWS], count[lo : lo + QUERY_ROWS]
        # Rows of up to so many newcomers; a very popular vector takes them in several turns.
        for turn in range(0, int(c.max()), most):
            at = turn + np.arange(most)
            rows = np.flatnonzero(c > turn)
            place = b[rows, None] + at
            added = np.where(at < c[rows, None], source[np.minimum(place, len(source) - 1)], -1)
            every = np.hstack([links[own[rows]], added])
            every.sort(axis=1)
            every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
            near = np.einsum("ijk,ik->ij", vectors[every], vectors[own[rows]])
            near[every < 0] = -np.inf
            best = np.argsort(-near, axis=1, kind="stable")
            links[own[rows]] = diverse(vectors, own[rows], np.take_along_axis(every, best, 1), np.take_along_axis(near, best, 1), most)


def search(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, width: int) -> np.ndarray:
    """Positions of the nearest vectors found for each query, nearest first (-1: none)."""
    entry = np.zeros(len(queries), int)
    for members, links in layers[:-1]:
        # Members of a layer keep their position in the next.
        entry = walk(vectors[members], links, queries, entry, 8)[0][:, 0]
    members, links = layers[-1]
    found = walk(vectors[members], links, queries, entry, min(width, len(members)))[0]
    return np.where(found >= 0, members[found], -1)


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def usable(rows: DataFrame) -> DataFrame:
    """vec_id and ``vector`` (doubles) of the vectors that can be compared: not null, not zero,
    no null, infinite or undefined component."""
    doubles = F.col("embedding").cast("array<double>")
    fine = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select("vec_id", doubles.alias("vector")).filter(
        F.col("vec_id").isNotNull() & fine & F.exists("vector", lambda x: x != 0)
    )


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Each different ``vector`` once, with ``vec_ids``: its ``most`` smallest ids in order.

    Ids are dealt into parts first, so that a vector with very many copies is spread over tasks.
    """
    part = F.pmod(F.xxhash64("vec_id"), F.lit(root_of(rows.count()))).alias("part")

    def least(ids: Column) -> Column:
        return F.slice(F.sort_array(ids), 1, most).alias("vec_ids")

    parts = rows.groupBy("vector", part).agg(least(F.collect_list("vec_id")))
    return parts.groupBy("vector").agg(least(F.flatten(F.collect_list("vec_ids"))))


def in_shards(rows: DataFrame) -> tuple[DataFrame, int]:
    """Deal distinct vectors into shards (column ``shard``) of similar length; also their number."""
    size = F.array_max(F.transform("vector", F.abs))
    shape = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / F.col("size")) * (x / F.col("size")))
    band = F.floor((F.log("size") + F.log(shape) / 2) / math.log(LENGTH_RATIO) + 0.5)
    banded = rows.withColumn("size", size).withColumn("band", band).drop("size")
    # No more bands than a double has powers of the ratio.
    counts = sorted((r["band"], math.ceil(r["count"] / SHARD_ROWS)) for r in banded.groupBy("band").count().collect())
    starts, shards = [], 0
    for number, own in counts:
        starts.append((number, own, shards))
        shards += own
    bands = rows.sparkSession.createDataFrame(starts, "band long, own int, start int")
    spread = F.pmod(F.xxhash64(F.get("vec_ids", F.lit(0))), F.col("own")).cast("int")
    return banded.join(F.broadcast(bands), "band").withColumn("shard", F.col("start") + spread).select(*rows.columns, "shard"), shards


def index_shards(dealt: DataFrame) -> DataFrame:
    """One row per shard of distinct vectors: ``shard`` and ``graph``, its vectors, their ids
    (``ids``, of which each vector has ``copies``) and flat neighbour arrays."""

    def make(shard: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id")
        ids, copies = np.concatenate(own["vec_ids"].tolist()), own["vec_ids"].map(len).to_numpy()
        vectors = np.array(own["vector"].tolist())
        layers = build(lifted(vectors).astype(np.float32))
        flat = {f"{kind}{i}": a for i, (m, k) in enumerate(layers) for kind, a in (("members", m), ("links", k.astype(np.int32)))}
        return pd.DataFrame({"shard": [shard[0]], "graph": [_packed(ids=ids, copies=copies, vectors=vectors, **flat)]})

    return dealt.withColumn("vec_id", F.get("vec_ids", F.lit(0))).groupBy("shard").applyInPandas(make, "shard int, graph binary")


def best_of_all(vectors: np.ndarray, queries: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` nearest vectors for each query, by comparing all of them."""
    return np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :most]


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, exact: bool = False) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, ``rank`` (from 1), vec_id, ``score``.

    Both tables have vec_id and vector, all of one dimension. A vector isn't its own neighbour.
    The score is the inner product in double precision; ties go to the smaller vec_id, among
    all copies of a vector that was found.
    Where there are no more than ``k`` candidates, all are returned. ``exact`` compares each
    query with every vector instead of walking the graphs, and so misses none.
    """
    spark = rows.sparkSession
    rows = stored(distinct_vectors(rows, k + 1), "vectors")  # one may be the query itself
    dealt, shards = in_shards(rows)
    index = stored(index_shards(dealt), "vector-index")
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def bundle(block: tuple, own: pd.DataFrame) -> pd.DataFrame:
        data = _packed(ids=own["vec_id"].to_numpy(), vectors=np.array(own["vector"].tolist()))
        return pd.DataFrame({"block": [block[0]], "queries": [data]})

    asked = queries.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(blocks)).cast("int"))
    asked = asked.groupBy("block").applyInPandas(bundle, "block int, queries binary")
    # One row, of bounded size, for each shard and block of queries.
    pairs = spark.range(shards * blocks).select((F.col("id") % shards).cast("int").alias("shard"), (F.col("id") / shards).cast("int").alias("block"))
    work = pairs.join(index, "shard").join(asked, "block").repartition(max(1, shards * blocks), "shard", "block")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for graph, asked_here in zip(batch["graph"], batch["queries"]):
                own, ask = np.load(io.BytesIO(graph)), np.load(io.BytesIO(asked_here))
                ids, copies, vectors = own["ids"], own["copies"], own["vectors"]
                first = np.cumsum(copies) - copies
                layers = [(own[f"members{i}"], own[f"links{i}"]) for i in range(sum(n.startswith("links") for n in own.files))]
                if exact:
                    found = best_of_all(vectors, ask["vectors"], k + 1)
                else:
                    scaled = ask["vectors"] / np.abs(ask["vectors"]).max(axis=1, keepdims=True)
                    points = np.hstack([scaled, np.zeros((len(scaled), 1))]).astype(np.float32)
                    found = search(lifted(vectors).astype(np.float32), layers, points, max(SEARCH_WIDTH, 2 * k))
                query, place = np.nonzero(found >= 0)
                at = found[query, place]
                score = np.full(found.shape, -np.inf)
                score[query, place] = np.einsum("ij,ij->i", ask["vectors"][query], vectors[at])
                # Each vector has an id at least, so none after the first k + 1 and their equals counts.
                last = -np.sort(-score, axis=1)[:, min(k, score.shape[1] - 1)]
                query, place = np.nonzero((found >= 0) & (score >= last[:, None]))
                at = found[query, place]
                many = copies[at]
                copy = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                out = pd.DataFrame({
                    "query_id": np.repeat(ask["ids"][query], many),
                    "vec_id": ids[np.repeat(first[at], many) + copy],
                    "score": np.repeat(score[query, place], many),
                })
                out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield out.groupby("query_id").head(k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = work.mapInPandas(answer, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest neighbours of each vector whose id is divisible by ``every``."""
    vectors = usable(read_table(spark, source_dir, "embeddings")).dropDuplicates(["vec_id"])
    return nearest(vectors, vectors.filter(F.col("vec_id") % every == 0))
