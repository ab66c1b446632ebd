"""Source audit against a plain count in Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import source_audit as audit

SCHEMA = "doc_id long, text string, lang string, source string, place int, n int"


def test_transducer_knows_each_place():
    for seed in range(60):
        r = random.Random(seed)
        terms = sorted({"".join(r.choices("abcé", k=r.randint(1, 6))).encode() for _ in range(1 + seed * 7)})
        made = audit.Transducer.of(terms)
        others = [t for t in (b"zz", b"a" * 9, b"\xc3", terms[0] + b"x") if t not in terms]
        assert made.places([*terms, *others]).tolist() == [*range(len(terms)), *[-1] * len(others)]
    endings = [s + e for s in "abcdefgh" for e in ("ing", "ings", "ed")]
    # One first state, and five that all these endings share.
    assert len(audit.Transducer.of(sorted(e.encode() for e in endings)).ends) == 7


def expected_rows(rows, least=10):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    out = []

    def ranked(lang, source, part, found, most=None):
        found.sort(key=lambda x: (-x[1], x[0].encode()))
        out.extend((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most]))

    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(who):
            total = sum(counts[lang, who][t] for t in kept)
            return {t: 1 + 10**9 * (counts[lang, who][t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own, whole = shares(source), shares(None)
        pairs = []
        for other in {s for g, s in groups if g == lang and s != source}:
            theirs = shares(other)
            pairs.append((other, sum(apart(own[t], theirs[t]) for t in kept)))
        ranked(lang, source, "pair", pairs)
        ranked(lang, source, "term", [(t, apart(own[t], whole[t])) for t in kept if counts[lang, source][t] and own[t] > whole[t]], 10)
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    words = ["Ab", "aB", "abc", "é", "É", "日本", "x1y", "it's", *["w" + chr(97 + i) * 2 for i in range(20)]]
    made = [(i, " ".join(r.choices(words[i % 5 :], k=30)), "ab"[i % 2], f"s{i % 7}", 0, 0) for i in range(150)]
    made += [made[0], made[0], (900, None, None, None, 0, 0), (901, "12 !", "a", "", 0, 0), (902, "rare", "c", "s1", 0, 0), (None, "rare", "c", None, 0, 0)]
    return made


@pytest.mark.parametrize("cells, part_bytes, pass_bytes", [(1 << 21, 1 << 24, 1 << 24), (40, 30, 1 << 24), (1 << 21, 30, 800)])
def test_audit(spark, rows, monkeypatch, cells, part_bytes, pass_bytes):
    monkeypatch.setattr(audit, "CELLS", cells)
    monkeypatch.setattr(audit, "PART_BYTES", part_bytes)
    monkeypatch.setattr(audit, "PASS_BYTES", pass_bytes)
    got = audit.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(tuple(x) for x in got.select("lang", "source", "part", "item", "value", "rank").collect()) == expected_rows(rows)


def test_no_documents(spark):
    assert audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
