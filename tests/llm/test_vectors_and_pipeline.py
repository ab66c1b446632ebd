"""Vector search against brute force, and the stages of the corpus pipeline."""

import numpy as np
import pytest

from tidemark.llm import hnsw


def test_recall_of_vector_search(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 700)
    v = np.random.default_rng(3).normal(size=(2000, 24)) * np.linspace(0.5, 2, 2000)[:, None]
    v[100:140] = v[100]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (None, rows[0][1])]
    usable = hnsw.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    assert usable.count() == 2000
    got = hnsw.nearest(usable, usable.filter("vec_id % 20 = 0")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["score"])
        assert r["score"] == pytest.approx(v[r["query_id"]] @ v[r["vec_id"]])
    hits = 0
    for q, scores in found.items():
        exact = np.delete(v @ v[q], q)
        hits += (np.array(scores) >= np.sort(exact)[-20] - 1e-9).sum()
        assert len(scores) == 20 and scores == sorted(scores, reverse=True)
    assert len(found) == 100 and hits >= 0.9 * 2000


def test_vector_with_more_copies_than_a_search_holds(spark):
    v = np.random.default_rng(5).normal(size=(1500, 16))
    v /= np.linalg.norm(v, axis=1)[:, None]
    v[::3] = v[0]
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(v)], "vec_id long, vector array<double>")
    found = {}
    for r in hnsw.nearest(rows, rows.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert len(found) == 75
    for q, ids in found.items():
        score = np.round(v @ v[q], 9)
        assert ids == sorted((i for i in range(1500) if i != q), key=lambda i: (-score[i], i))[:20]


@pytest.mark.parametrize("exact", [False, True])
def test_one_far_longer_vector_hides_no_neighbours(spark, monkeypatch, exact):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 700)
    v = np.random.default_rng(8).normal(size=(2000, 16))
    v /= np.linalg.norm(v, axis=1)[:, None]
    v[7] *= 1e4
    v[9] *= 1e-200
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(v)], "vec_id long, vector array<double>")
    found = {}
    for r in hnsw.nearest(rows, rows.filter("vec_id % 20 = 0"), exact=exact).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = sum(len(set(sorted((i for i in range(2000) if i != q), key=lambda i: -(v[i] @ v[q]))[:20]) & own) for q, own in found.items())
    assert len(found) == 100 and hits >= (2000 if exact else 1800)


def test_few_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, vector array<double>")
    got = hnsw.nearest(three, three.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 1, 1.0), (2, 2, 0.0)]
    assert hnsw.nearest(three.limit(0), three.limit(0)).count() == 0


def test_pipeline_stages(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    base = "the quick brown fox jumps over the lazy dog and runs far away into the green woods " * 4
    rows = [(i, f"{base} {i} " + f"word{i} other{i} " * 40, "en", "ab"[i % 2], 0, 1) for i in range(20)]
    # Copies, a text without letters, an empty one, and a credential made up for this test.
    rows += [(90, rows[0][1], "en", "a", 0, 1), rows[1], (91, "12 34", "en", "a", 0, 1), (92, None, None, None, None, None)]
    rows += [(93, "here password=abcdefgh12 ends " + "unlike anything else at all " * 9, "en", "b", 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, slot int")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").cache()
        results[name] = docs
        if name != "pack sequences":
            assert docs.schema.names == before.schema.names
        assert stage(spark, before.limit(0), "").count() == 0
    assert results["identify language"].filter("doc_id in (91, 92)").count() == 0
    kept = results["drop near-duplicates"]
    assert kept.filter("doc_id = 90").count() == 0 and kept.filter("doc_id = 1").count() <= 1
    masked = {r["doc_id"]: r for r in results["remove secrets"].collect()}[93]
    assert masked["text"].startswith("here [secret] ends") and masked["n_chars"] == len(masked["text"])
    assert results["pack sequences"].count() > 0
