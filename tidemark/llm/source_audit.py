"""How the word use of each source departs from that of the other sources of its language.

Texts are read twice. The first pass counts in how many documents of a language each term
occurs. Terms with enough documents are kept, sorted and numbered, and compiled into a minimal
acyclic transducer: equal endings share their states, and the numbers skipped on the way
through a term add up to its place in the sorted vocabulary. The second pass streams all
texts through it, which counts kept terms per source by number and drops everything else
before anything is shuffled.

The transducer is what keeps a whole vocabulary small enough for every task. A vocabulary of
more than ``PART_BYTES`` is compiled in parts. Every pass over the texts takes as many of them
as have ``PASS_BYTES`` together, so memory is bounded for any vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, running_totals
from tidemark.workspace import stored

#: Bytes of terms: everything but ASCII characters other than letters.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

#: Bytes of terms in one transducer, which has at most one transition of 16 bytes for each.
PART_BYTES = 8 << 20
#: Bytes of the transducers that all tasks hold at a time.
PASS_BYTES = 128 << 20
#: Terms that a task counts before it passes its counts on.
HELD_TERMS = 500_000
#: Sources times terms that are compared in one task.
CELLS = 1 << 21


@dataclass
class Transducer:
    """Maps each term of a sorted vocabulary to its place in it.

    ``steps`` holds state and byte of every transition, sorted; ``skips`` how many terms sort
    before those that take it; ``ends`` whether a term may end in a state.
    """

    steps: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> Transducer:
        """Compile distinct terms that come in order."""
        states: dict[tuple, int] = {}
        path: list[list] = [[False]]  # per open state: whether a term ends there, then its transitions
        before = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                path[-1].append((before[len(path) - 1], states.setdefault(state, len(states))))

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
            close(shared)
            path += [[False] for _ in term[shared:]]
            path[-1][0] = True
            before = term
        close(0)
        states.setdefault(tuple(path[0]), len(states))  # always the last: no other state leads as far

        steps, targets, skips, sizes = [], [], [], []
        for number, (end, *moves) in enumerate(states):
            size = int(end)
            for byte, target in moves:
                steps.append(number << 8 | byte)
                targets.append(target)
                skips.append(size)
                size += sizes[target]
            sizes.append(size)
        ends = np.array([end for end, *_ in states], bool)
        return cls(np.array(steps, np.int64), np.array(targets, np.int32), np.array(skips, np.int32), ends)

    def places(self, terms: list[bytes]) -> np.ndarray:
        """Place of each term in the vocabulary; -1 for others. All terms advance together."""
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        data, starts = np.frombuffer(b"".join(terms), np.uint8), np.cumsum(lengths) - lengths
        state = np.full(len(terms), len(self.ends) - 1)
        place, found = np.zeros(len(terms), np.int64), np.full(len(terms), -1)
        going, depth = np.arange(len(terms)), 0
        while len(going):
            over = lengths[going] == depth
            ended = going[over & self.ends[state[going]]]
            found[ended] = place[ended]
            going = going[~over]
            step = state[going] << 8 | data[starts[going] + depth]
            at = np.searchsorted(self.steps, step)
            known = at < len(self.steps)
            known[known] = self.steps[at[known]] == step[known]
            going, at = going[known], at[known]
            place[going] += self.skips[at]
            state[going] = self.targets[at]
            depth += 1
        return found


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order, as UTF-8; only the letters A to Z are lower-cased."""
    return TERM.findall(text.encode().lower())


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])


def kept_terms(texts: DataFrame, least: int) -> DataFrame:
    """lang, term, ``place`` and ``part`` of every term in at least so many documents of a
    language. Places follow the order of lang, then term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pd.DataFrame]:
            for lang, own in found.items():
                yield pd.DataFrame({"lang": lang, "term": list(own), "documents": list(own.values())})
            found.clear()

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found[lang].update(set(terms_of(text)))
            if sum(map(len, found.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    counts = texts.select("text", "lang").mapInPandas(count, "lang string, term binary, documents long")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least)
    sized = kept.select("lang", "term", F.lit(1).alias("one"), F.octet_length("term").cast("long").alias("size"))
    ranges = stored(sized.repartitionByRange("lang", "term").withColumn("chunk", F.spark_partition_id()), "terms")
    placed = running_totals(ranges, [], "chunk", ["lang", "term"], {"place": "one", "before": "size"})
    return stored(placed.select("lang", "term", "place", F.floor(F.col("before") / PART_BYTES).cast("int").alias("part")), "vocabulary")


def compiled(vocabulary: DataFrame) -> DataFrame:
    """One transducer for each part and language, and the place of its first term."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = Transducer.of(sorted(map(bytes, rows["term"])))
        arrays = {k: [v.tobytes()] for k, v in vars(made).items()}
        return pd.DataFrame({"lang": rows["lang"].iloc[:1].to_numpy(), "part": rows["part"].iloc[0], "first": rows["place"].min(), **arrays})

    schema = "lang string, part int, first long, steps binary, targets binary, skips binary, ends binary"
    return vocabulary.groupBy("lang", "part").applyInPandas(build, schema)


def recount(texts: DataFrame, transducers: DataFrame) -> DataFrame:
    """How often each term of these transducers occurs: lang, source, place, ``n``."""
    kinds = {"steps": np.int64, "targets": np.int32, "skips": np.int32, "ends": bool}
    loaded = defaultdict(list)
    for r in transducers.toLocalIterator():
        loaded[r["lang"]].append((r["first"], Transducer(**{k: np.frombuffer(r[k], kind) for k, kind in kinds.items()})))
    shared = texts.sparkSession.sparkContext.broadcast(loaded)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_lang = shared.value
        found: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def counted() -> Iterator[pd.DataFrame]:
            for (lang, source), own in found.items():
                terms, n = list(own), np.fromiter(own.values(), np.int64, len(own))
                for first, transducer in by_lang[lang]:
                    place = transducer.places(terms)
                    kept = place >= 0
                    yield pd.DataFrame({"lang": lang, "source": source, "place": first + place[kept], "n": n[kept]})
            found.clear()

        for batch in batches:
            for text, lang, source in zip(batch["text"], batch["lang"], batch["source"]):
                if lang in by_lang:
                    found[lang, source].update(terms_of(text))
            if sum(map(len, found.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    return texts.mapInPandas(count, "lang string, source string, place long, n long").groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def passes(transducers: DataFrame) -> list[tuple[int, int]]:
    """First and last part of each pass over the texts."""
    size = sum((F.octet_length(c) for c in ("steps", "targets", "skips", "ends")), F.lit(0))
    found: list[tuple[int, int]] = []
    held = 0
    for part, own in transducers.groupBy("part").agg(F.sum(size)).orderBy("part").collect():
        if not found or held + own > PASS_BYTES:
            found.append((part, part))
            held = 0
        found[-1] = (found[-1][0], part)
        held += own
    return found


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences in billionths, from 1, in exact arithmetic."""
    exact = "decimal(38,0)"
    return 1 + F.call_function("div", F.lit(SCALE).cast(exact) * (n + 2).cast("decimal(20,0)"), (total + 2 * terms).cast(exact))


def departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources (by number, the smaller first) of a language, the sum over all terms.

    Terms are dealt into blocks. A task fills one block's table of sources and terms, which
    also has the shares of terms that a source lacks, and passes on one sum per pair.
    """
    width = F.greatest(F.lit(1), F.floor(F.lit(CELLS) / F.col("sources"))).cast("long")
    block = F.floor((F.col("place") - F.col("first")) / width)
    known = counts.join(groups, ["lang", "source"]).select(
        "lang", block.alias("block"), "number", (F.col("place") - F.col("first") - block * width).alias("at"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), F.lit(0).cast("long").alias("wide"),
    )
    # Each block learns of every source its share of absent terms, and how many terms it has.
    blocks = groups.filter("terms > 0").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("terms") - 1) / width))))
    absent = blocks.select(
        "lang", "block", "number", F.lit(-1).cast("long").alias("at"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
        F.least(width, F.col("terms") - F.col("block") * width).alias("wide"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        is_absent = rows["at"] < 0
        every, some = rows[is_absent].sort_values("number"), rows[~is_absent]
        table = np.repeat(every["p"].to_numpy()[:, None], int(every["wide"].iloc[0]), axis=1)
        table[some["number"], some["at"]] = some["p"]
        sums = []
        for a, p in enumerate(table):
            q = table[a + 1 :]
            sums.append(((p - q) ** 2 // (p + q)).sum(axis=1))
        a, b = np.triu_indices(len(table), 1)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "a": a, "b": b, "value": np.concatenate(sums)})

    parts = known.unionByName(absent).groupBy("lang", "block").applyInPandas(compare, "lang string, a int, b int, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each one apart.

    ``documents`` has text, lang and source; nulls count as empty, repeated rows as documents
    of their own. Rows of the part ``pair`` compare a source with each other one of its
    language over all kept terms. Rows of the part ``term`` are the ``top`` terms that it uses
    more than its language does. Ties go by the items' order in UTF-8.
    """
    texts = _texts(documents)
    vocabulary = kept_terms(texts, least)
    transducers = stored(compiled(vocabulary), "transducers")
    ranges = [F.col("part").between(*ends) for ends in passes(transducers)] or [F.lit(False)]
    counts = stored(reduce(DataFrame.unionByName, [recount(texts, transducers.filter(r)) for r in ranges]), "term-counts")

    languages = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.min("place").alias("first"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = Window.partitionBy("lang")
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "first"]).withColumns({
        "number": F.row_number().over(whole.orderBy("source")) - 1,
        "sources": F.count(F.lit(1)).over(whole),
        "lang_total": F.sum("total").over(whole),
    })
    groups = stored(groups, "sources")

    one = groups.select("lang", "source", F.col("number").alias("_own"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("_other"))
    both = one.join(other, "lang").filter("_own != _other").withColumns({"a": F.least("_own", "_other"), "b": F.greatest("_own", "_other")})
    pairs = both.join(_pair_sums(counts, groups), ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
    in_group = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(in_group.orderBy(F.desc("value"), "item")))

    shares = counts.withColumn("in_lang", F.sum("n").over(Window.partitionBy("place"))).join(groups, ["lang", "source"])
    shares = shares.withColumns({"p": share(F.col("n"), F.col("total"), F.col("terms")), "q": share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))})
    apart = shares.filter("p > q").select("lang", "source", "place", departure(F.col("p"), F.col("q")).alias("value"))
    first = apart.withColumn("rank", F.row_number().over(in_group.orderBy(F.desc("value"), "place"))).filter(F.col("rank") <= top)
    terms = first.join(vocabulary.select("place", F.decode("term", "UTF-8").alias("item")), "place")

    columns = ["item", F.col("value").cast("long").alias("value"), "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).unionByName(
        terms.select("lang", "source", F.lit("term").alias("part"), *columns)
    )


def divergence_of_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_sources(read_table(spark, source_dir, "documents"))
