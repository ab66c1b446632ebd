"""From raw documents to packed training sequences, stage by stage.

1. Documents whose language can't be told go.
2. One document of each group of near-duplicates stays.
3. Secrets are masked.
4. Sources are mixed to their target weights.
5. Documents are packed into sequences of tokens.

Each stage is a function of (spark, documents, source_dir). Its result is written as Parquet
before the next one reads it, so a lost executor or a restart costs one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read_table
from tidemark.llm.langid import drop_unknown_language
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.packing import pack, read_tokenizer
from tidemark.llm.secret_scan import mask_secrets
from tidemark.llm.simhash import keep_one_of_each
from tidemark.workspace import stored


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return drop_unknown_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return pack(docs, read_tokenizer())


STAGES = [
    ("identify language", identify_language),
    ("drop near-duplicates", drop_near_duplicates),
    ("remove secrets", remove_secrets),
    ("mix sources", mix),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
