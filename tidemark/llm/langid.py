"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside Spark tasks and sums them by bucket; the table
of log-probabilities has a fixed size (languages x buckets) and is broadcast. Scoring looks
up the row of each n-gram and adds, a batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table

UNKNOWN = "und"
BUCKET_BITS = 15
ORDERS = (1, 2, 3)
#: Characters scored at a time; longer texts are read in pieces.
BLOCK = 1 << 20
HELD_OUT_PART, PARTS = 2, 4


def buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text, in blocks. Case doesn't count."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    longest = max(ORDERS)
    for at in range(0, len(codes), BLOCK):
        block = codes[at : at + BLOCK + longest - 1]
        own = min(BLOCK, len(codes) - at)
        h = np.zeros(len(block), np.uint32)
        for n in range(1, longest + 1):
            h = (h[: len(block) - n + 1] * np.uint32(0x01000193)) ^ (block[n - 1 :] + np.uint32(n))
            if n in ORDERS:
                yield (h[:own] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities: ``table`` by bucket and language, ``prior`` by language."""

    languages: list[str]
    table: np.ndarray
    prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` (0.0) for a text that
        is null or has no letter, or when no language was learned."""
        if not self.languages or not text or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        scores = self.prior.copy()
        for found in buckets(text):
            times = np.bincount(found, minlength=len(self.table)) if len(found) > len(self.table) else None
            scores += times @ self.table if times is not None else self.table[found].sum(axis=0, dtype=np.float64)
        best = int(np.argmax(scores))
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang); rows with a null in either are left out.

    Each task counts for itself and passes on one row per language and bucket at most, so a
    common language costs no more than a rare one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for found in buckets(text):
                    own += np.bincount(found, minlength=len(own))
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(some, -1), "n": np.append(own[some], texts[lang])})

    rows = (
        labelled.select("text", "lang").dropna()
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()  # languages x buckets
    )
    languages = sorted(rows["lang"].unique())
    table = np.ones((1 << BUCKET_BITS, len(languages)))
    texts = np.ones(len(languages))
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        seen = own[own["bucket"] >= 0]
        table[seen["bucket"], i] += seen["n"]
        texts[i] = own.loc[own["bucket"] < 0, "n"].sum()
    table = np.log(table / table.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, table, np.log(texts / texts.sum()))


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out() -> Column:
    """True for the quarter of ids that training never sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % PARTS == HELD_OUT_PART


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = train(documents.filter(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), language(model, F.col("text")).alias("_found")).select(
        "doc_id", "held_out", "_found.*"
    )


def drop_unknown_language(documents: DataFrame) -> DataFrame:
    """Documents in some language that the labelled ones teach; texts without letters go."""
    found = language(train(documents), F.col("text"))
    return documents.filter(found.getField("lang_pred") != UNKNOWN)
