"""From raw documents to packed training sequences.

Each stage reads all that the one before kept, stored as Parquet:

1. documents in no learned language go
2. documents that fail the quality rules go
3. of equal texts one stays
4. of near copies one stays
5. what is left is packed into sequences of 1024 tokens

Null texts have no language and go first. Rows that repeat both id and text count
as copies, of which one stays. An empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mergewatch.llm import exact_dedup, language, packing, quality, simhash
from mergewatch.session import scratch_path, session_conf
from mergewatch.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.keep_one_of_each(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, attached_space=True)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


#: Texts can be long, and both sides of an executor hold a batch of them several times.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with session_conf(spark, SMALL_BATCHES):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
