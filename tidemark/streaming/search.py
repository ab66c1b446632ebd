"""A word index over live products, kept current with every product change.

The index is stored in hash buckets of the word, so a search opens only the buckets of its
words. A micro-batch reads the products that it touched as they were and as they are now, and
stores only the words whose counts differ: a new price or stock level adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import nfc
from tidemark.operators.merge import live_rows, replica_view
from tidemark.plans.replica_sql import PRODUCTS_REPLICA_CTE
from tidemark.plans.shop import CHANGE_LOG_TABLE, ShopData
from tidemark.sources.changelog import stream_change_log
from tidemark.streaming.jobs import load_once
from tidemark.streaming.replication import ReplicationTarget, await_all, start_replication
from tidemark.streaming.views import BEFORE_ALL, LatestRows
from tidemark.tables import PRODUCTS
from tidemark.workspace import new_work_dir

#: Runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
POSTINGS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("in_name", T.LongType()),
        T.StructField("in_description", T.LongType()),
    ]
)


def words(text: Column) -> Column:
    """The words of a text in order, repeats included. Case and Unicode form don't matter."""
    return F.coalesce(F.regexp_extract_all(nfc(F.lower(text)), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def postings(products: DataFrame) -> DataFrame:
    """One row per word and product: how often the name and the description have it."""

    def found(column: str) -> Column:
        counts = [F.lit(int(column == c)).cast("long").alias(f"in_{c}") for c in ("name", "description")]
        return F.transform(words(F.col(column)), lambda w: F.struct(w.alias("word"), *counts))

    each = products.select("product_id", F.inline(F.concat(found("name"), found("description"))))
    return each.groupBy("word", "product_id").agg(F.sum("in_name").alias("in_name"), F.sum("in_description").alias("in_description"))


class ProductSearch:
    """The products replica and its word index under one root. Creating it loads the snapshot
    unless that was done before."""

    def __init__(self, spark: SparkSession, root: str, shop: ShopData):
        self.spark = spark
        self.target = ReplicationTarget.under(spark, root, PRODUCTS)
        load_once(self.target, shop)
        self.index = LatestRows(spark, f"{root}/words", POSTINGS, "word", ["word", "product_id"])
        if not self.index.exists():
            first = postings(self._live(0))
            self.index.create(self.index.changes(BEFORE_ALL, first, first.limit(0)))

    def _live(self, before_batch: int, keys: DataFrame | None = None) -> DataFrame:
        return live_rows(replica_view(self.target.store.read(before_batch, keys), PRODUCTS))

    def update(self, batch_id: int) -> None:
        """Index the products that a batch touched, after the replica has stored it."""
        touched = self.target.store.keys_of(batch_id)
        before, now = postings(self._live(batch_id, touched)), postings(self._live(batch_id + 1, touched))
        changed = self.index.changes(batch_id, now, before).join(before, POSTINGS.names, "left_anti")
        self.index.append(changed, batch_id)

    def follow(self, log: DataFrame) -> None:
        """Take in all records that the log holds now."""
        await_all(self.spark, [start_replication(log, self.target, on_batch=self.update)])

    def find(self, text: str) -> DataFrame:
        """Products that have every word of ``text``, with the number of places found."""
        wanted = self.spark.range(1).select(F.explode(F.array_distinct(words(F.lit(text)))).alias("word"))
        hits = self.index.present(keys=wanted).groupBy("product_id").agg(
            F.count(F.lit(1)).alias("_words"), F.sum("in_name").alias("in_name"), F.sum("in_description").alias("in_description")
        )
        return hits.join(wanted.agg(F.count(F.lit(1)).alias("_words")), "_words").drop("_words")


def product_search_index(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The word index over live products after the products stream is drained.

    A second run on the same ``root`` goes on from the stream's checkpoint.
    """
    shop = ShopData(spark, source_dir)
    search = ProductSearch(spark, root or new_work_dir(spark, "product-search"), shop)
    search.follow(stream_change_log(spark, shop.path(CHANGE_LOG_TABLE)))
    return search.index.present()


PRODUCT_SEARCH_INDEX_SQL = f"""WITH {PRODUCTS_REPLICA_CTE},
found AS (
  SELECT unnest(regexp_extract_all(nfc_normalize(lower(name)), '{WORD}')) AS word, product_id, 1 AS n, 0 AS d FROM products_live
  UNION ALL
  SELECT unnest(regexp_extract_all(nfc_normalize(lower(description)), '{WORD}')), product_id, 0, 1 FROM products_live)
SELECT word, product_id, CAST(sum(n) AS BIGINT) AS in_name, CAST(sum(d) AS BIGINT) AS in_description
FROM found GROUP BY word, product_id"""
