"""Secrets in every version of every text, scanned once per distinct text and rule version.

Texts are addressed by their SHA-256. A ledger records which text was scanned with which
version of which rule, and the spans found there. A later run scans only pairs that the
ledger lacks, however many paths or versions hold the same text, and findings are joined
back to all of them. Spark expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bind, collect_steps, read_table
from tidemark.workspace import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets where capture group ``group`` is long enough."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
SPAN = "struct<start:int,end:int>"
SPANS = f"array<{SPAN}>"
MASK = "[secret]"
PIECE = 1024
LEDGER = f"blob string, kind string, version int, spans {SPANS}"


def blob_id(text: Column) -> Column:
    """Content address; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, end) in code points.

    The pieces between matches and the matches themselves alternate, so adding up their
    lengths gives the positions. Texts without a match are passed over once.
    """
    pattern = F.lit(rule.pattern)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        match = pair.getField("match")
        start = at + F.char_length(pair.getField("gap"))
        end = start + F.char_length(match)
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        if rule.least:
            found = F.when(F.char_length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least, found).otherwise(none)
        return end, found

    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = bind(
        matches, lambda all_: F.zip_with(all_, F.slice(F.split(text, pattern), 1, F.size(all_)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    )
    none = F.array().cast(SPANS)
    return F.when(text.rlike(rule.pattern), collect_steps(pairs, F.lit(0), SPAN, step)).otherwise(none)


def scan_unseen(texts: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows for the pairs of text and rule version that ``ledger`` lacks.

    ``texts`` has ``text``, one row per path and version; any number may repeat. Texts
    without findings get ledger rows with no spans, so they aren't scanned again.
    """
    blobs = texts.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    wanted = F.lit(True)
    if ledger is not None:
        current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").filter(F.col("seen").isNull() | (F.size(F.array_except(current, "seen")) > 0))
    scans = []
    for r in rules:
        if ledger is not None:
            pair = F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
            wanted = F.col("seen").isNull() | ~F.array_contains("seen", pair)
        scans.append(
            F.when(wanted, F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
        )
    return blobs.select("blob", F.explode(F.array(*scans)).alias("scan")).filter("scan is not null").select("blob", "scan.*")


def update_ledger(texts: DataFrame, path: str, rules: Sequence[Rule] = RULES, exists: bool = True) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, append it there, and return the whole ledger."""
    spark = texts.sparkSession
    before = spark.read.schema(LEDGER).parquet(path) if exists else None
    scan_unseen(texts, before, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per text with findings under the given rule versions: all spans in order of start."""
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    current = F.lit(False)
    for r in rules:
        current = current | ((F.col("kind") == r.kind) & (F.col("version") == r.version))
    found = ledger.filter(current & (F.size("spans") > 0)).select("blob", "kind", F.inline("spans"))
    row = F.struct("start", F.element_at(order, F.col("kind")).alias("rule"), "end", "kind")
    return found.distinct().groupBy("blob").agg(F.array_sort(F.collect_list(row)).alias("found"))


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every whole document, found through a fresh ledger.

    A null text counts as empty. Documents with the same text share one scan.
    """
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    ledger = update_ledger(documents, new_work_dir(spark, "secret-ledger"), exists=False)
    by_path = documents.select("doc_id", blob_id(F.col("text")).alias("blob")).join(findings(ledger), "blob", "left")
    found = F.coalesce("found", F.array())

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s.getField("kind") == kind)).cast("long").alias(f"n_{kind}")

    written = F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.getField("kind"), s.getField("start"), s.getField("end"))), ",")
    return by_path.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(written, 256).alias("base_sha256"), written.alias("spans"))


def masked(text: Column, found: Column, mask: str = MASK) -> Column:
    """A text with each secret replaced; overlapping spans are replaced together.

    What lies between the secrets is joined by the mask. Finding a position in a text means
    walking to it from the start, so the text is cut once into pieces of equal length, and
    each gap is taken from the pieces that it touches.
    """

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        start = span.getField("start")
        gap = F.array(F.struct(at.alias("start"), start.alias("end")))
        return F.greatest(at, span.getField("end")), F.when(start >= at, gap).otherwise(F.array().cast(SPANS))

    def between(pieces: Column, gap: Column) -> Column:
        start, end = gap.getField("start"), gap.getField("end")
        first = F.floor(start / PIECE).cast("int")
        touched = F.slice(pieces, first + 1, F.ceil(end / PIECE).cast("int") - first)
        return F.when(end > start, F.substring(F.array_join(touched, ""), start - first * PIECE + 1, end - start)).otherwise("")

    def span_of(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    # An empty span at the end makes the rest of the text the last gap.
    last = F.char_length(text)
    spans = F.concat(F.transform(found, lambda s: span_of(s.getField("start"), s.getField("end"))), F.array(span_of(last, last)))
    gaps = collect_steps(spans, F.lit(0), SPAN, step)
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return bind(cut, lambda pieces: F.array_join(F.transform(gaps, lambda gap: between(pieces, gap)), mask))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` adjusted."""
    ledger = update_ledger(documents.select("text"), new_work_dir(documents.sparkSession, "secret-ledger"), exists=False)
    found = findings(ledger).select(F.col("blob").alias("_blob"), F.col("found").alias("_found"))
    joined = documents.join(found, blob_id(documents["text"]) == F.col("_blob"), "left")
    text = F.when(F.col("_found").isNull(), documents["text"]).otherwise(masked(documents["text"], F.col("_found")))
    clean = joined.withColumn("text", text).select(*documents.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else clean
