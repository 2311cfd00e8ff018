"""Turn a raw document table into packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of input tables.  All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import credentials, decontaminate, ngram_join, packing, quality, tokens
from inkwell.plans.tables import read_table
from inkwell.sources import storage

#: Probability of good quality below which a document goes.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learnt from the labels takes for bad."""
    scores = quality.score_documents(docs, read_table(spark, tables_dir, "labels"))
    bad = scores.filter(F.col("score") < LEAST_QUALITY).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = ngram_join.near_duplicates(docs)
    copies = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontaminate.leaked_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take secrets out of the texts, and count their characters anew."""
    masked = credentials.mask_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2,048."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = storage.new_location(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
