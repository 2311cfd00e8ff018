"""Persisted index layout: postings, document metadata, vocabulary and stats.

An index is a folder::

    <root>/<tables>/postings     Parquet, partitioned by bucket (first letter of term),
                                 in ranges of term and document
    <root>/<tables>/metadata     Parquet (doc_id, title) in ranges of doc_id
    <root>/<tables>/vocabulary   Parquet (term, df, idf) of the kept terms
    <root>/stats                 JSON, one object for each time the index was written

Every build, overwrite and update writes its tables to a new folder.  The index
changes only when the stats object that names the folder is added, as the last
step: a job that stops before leaves the old index as it was.  The newest
object counts.  Tables that lie in ``<root>`` itself, without stats, are read
too.  All are read with fixed schemas, so an all-null title column or an empty
postings table keeps its columns.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from inkwell.operators.index import POSTINGS_SCHEMA, IndexBuild

METADATA_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("title", T.StringType())])
VOCABULARY_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("df", T.LongType()), T.StructField("idf", T.DoubleType())]
)
STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("tf", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)
STATS_SCHEMA = T.StructType(
    [
        T.StructField("total_docs", T.LongType()),
        T.StructField("partitions", T.IntegerType()),
        T.StructField("min_df", T.IntegerType()),
        T.StructField("max_df_ratio", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("generation", T.IntegerType()),
        T.StructField("tables", T.StringType()),
        T.StructField("applied_batches", T.ArrayType(T.StringType())),
    ]
)
STATS_COLUMNS = ["total_docs", "partitions", "min_df", "max_df_ratio", "description"]


@dataclass
class StoredIndex:
    postings: DataFrame
    metadata: DataFrame
    stats: dict | None
    root: str

    @property
    def vocabulary_path(self) -> str:
        return f"{table_root(self.root, self.stats)}/vocabulary"

    @property
    def statistics_path(self) -> str:
        return f"{table_root(self.root, self.stats)}/statistics"


def table_root(root: str, stats: dict | None) -> str:
    return f"{root}/{stats['tables']}" if stats else root


def write_tables(spark: SparkSession, build: IndexBuild, metadata: DataFrame, root: str, mode: str,
                 partitions: int | None, description: str, applied_batches: list[str] | None = None,
                 keep_statistics: bool = False, json_layout: bool = False) -> None:
    """Write an index as a whole.  ``mode`` is ``overwrite`` or ``error`` (refuse to replace one).

    Ranges of term and document keep the files of a bucket few, and split a
    term with very many documents over several.
    """
    current = read_stats(spark, root)
    if mode == "error" and current is not None:
        raise FileExistsError(f"an index exists at {root}; pass mode='overwrite' to replace it")
    generation = (current["generation"] if current else 0) + 1
    tables = f"g{generation}-{uuid.uuid4().hex[:8]}"
    fmt = "json" if json_layout else "parquet"
    (metadata.select("doc_id", "title").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .write.format(fmt).save(f"{root}/{tables}/metadata"))
    if keep_statistics:
        build.statistics.write.parquet(f"{root}/{tables}/statistics")
    (build.postings.repartitionByRange("bucket", "term", "doc_id").sortWithinPartitions("bucket", "term", "doc_id")
     .write.partitionBy("bucket").format(fmt).save(f"{root}/{tables}/postings"))
    build.vocabulary.write.parquet(f"{root}/{tables}/vocabulary")
    row = (int(build.total_docs), partitions, int(build.min_df), float(build.max_df_ratio), description,
           generation, tables, list(applied_batches or []))
    spark.createDataFrame([row], STATS_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/stats")


def read_stats(spark: SparkSession, root: str) -> dict | None:
    """The newest stats object as a dict, or None when the index has no stats."""
    try:
        row = spark.read.schema(STATS_SCHEMA).json(f"{root}/stats").orderBy(F.desc("generation")).first()
    except AnalysisException:
        return None
    return row.asDict() if row is not None else None


def read_postings(spark: SparkSession, root: str, stats: dict | None = None, json_layout: bool = False) -> DataFrame:
    base = table_root(root, stats or read_stats(spark, root))
    reader = spark.read.schema(POSTINGS_SCHEMA)
    df = reader.json(f"{base}/postings") if json_layout else reader.parquet(f"{base}/postings")
    return df.select(*[f.name for f in POSTINGS_SCHEMA.fields])


def read_metadata(spark: SparkSession, root: str, stats: dict | None = None, json_layout: bool = False) -> DataFrame:
    base = table_root(root, stats or read_stats(spark, root))
    reader = spark.read.schema(METADATA_SCHEMA)
    return reader.json(f"{base}/metadata") if json_layout else reader.parquet(f"{base}/metadata")


def read_vocabulary(spark: SparkSession, root: str, stats: dict | None = None) -> DataFrame:
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{table_root(root, stats or read_stats(spark, root))}/vocabulary")


def read_statistics(spark: SparkSession, root: str, stats: dict | None = None) -> DataFrame:
    return spark.read.schema(STATISTICS_SCHEMA).parquet(f"{table_root(root, stats or read_stats(spark, root))}/statistics")


def open_index(spark: SparkSession, root: str, json_layout: bool = False) -> StoredIndex:
    """Open a written index; stats are optional."""
    stats = read_stats(spark, root)
    return StoredIndex(
        read_postings(spark, root, stats, json_layout),
        read_metadata(spark, root, stats, json_layout),
        stats,
        root,
    )


def index_size(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of the postings files per bucket folder, from file listings only.

    Reads files with the ``binaryFile`` source but selects only ``path`` and
    ``length``, so contents are never loaded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .load(f"{table_root(root, read_stats(spark, root))}/postings")
        .select("path", "length")
    )
    bucket = F.regexp_extract(F.col("path"), r"/bucket=([^/]+)/", 1)
    return (
        files.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        .select("bucket", "files", "bytes", F.ceil(F.col("bytes") / 1024).cast("bigint").alias("size_kb"))
    )
