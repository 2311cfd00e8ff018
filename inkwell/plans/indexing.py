"""Index-building jobs over the article corpus and the fetched pages.

Each job takes a Spark session and the folder holding the input tables,
builds what it describes under a fresh location in the shared folder, and
returns the result as a DataFrame read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from inkwell.operators import feed
from inkwell.operators import index as ix
from inkwell.plans.tables import read_table
from inkwell.sources import index_store as store
from inkwell.sources.corpus import canonical_documents, split_indexable
from inkwell.sources.storage import new_location

DEFAULT_DESCRIPTION = "TF-IDF inverted index: postings partitioned by first letter of term"


def article_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical documents of the article feed (null ids kept, null texts dropped)."""
    return canonical_documents(read_table(spark, tables_dir, "articles"))


def latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of each article id, as one document per id."""
    latest = feed.latest_revisions(read_table(spark, tables_dir, "articles"))
    return latest.filter(F.col("text").isNotNull()).select(F.col("id").alias("doc_id"), "title", "text")


def page_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical documents of the fetched pages (page_id, name, content by the candidate lists)."""
    return canonical_documents(read_table(spark, tables_dir, "wiki_pages"))


def write_index(
    spark: SparkSession,
    docs: DataFrame,
    root: str,
    min_df: int = 1,
    max_df_ratio: float = 0.8,
    mode: str = "error",
    partitions: int | None = None,
    description: str = DEFAULT_DESCRIPTION,
    keep_statistics: bool = False,
    json_layout: bool = False,
) -> ix.IndexBuild:
    """Build and write an index of canonical documents.

    Rows with a null id are set aside in ``<root>/rejected`` and not indexed.
    ``partitions`` (optional) spreads the corpus over at least that many partitions
    before tokenizing, for inputs that arrive in few large files, and is kept in the stats.
    ``mode='error'`` refuses to write over an existing index.
    """
    if mode == "error" and store.read_stats(spark, root) is not None:
        raise FileExistsError(f"an index exists at {root}; pass mode='overwrite' to replace it")
    docs = ix.spread(docs, int(partitions) if partitions else None)
    good, rejected = split_indexable(docs)
    build = ix.build_index(good, min_df, max_df_ratio)
    try:
        store.write_tables(spark, build, good, root, mode, partitions, description,
                           keep_statistics=keep_statistics, json_layout=json_layout)
        rejected.write.mode("append").parquet(f"{root}/rejected")
    finally:
        build.release()
    return build


def build_article_index(spark: SparkSession, tables_dir: str, min_df: int = 1, max_df_ratio: float = 0.8,
                        root: str | None = None, **kw) -> str:
    root = root or new_location(spark, "article-index")
    write_index(spark, article_documents(spark, tables_dir), root, min_df, max_df_ratio, **kw)
    return root


def build_index(spark: SparkSession, tables_dir: str, min_df: int = 1, max_df_ratio: float = 0.8) -> DataFrame:
    """Postings of the article index, read back from the written index."""
    root = build_article_index(spark, tables_dir, min_df, max_df_ratio)
    return store.read_postings(spark, root)


def build_pages_index(spark: SparkSession, tables_dir: str, min_df: int = 2, max_df_ratio: float = 0.8) -> DataFrame:
    """Postings of the fetched-pages index (roles page_id, name, content)."""
    root = new_location(spark, "pages-index")
    write_index(spark, page_documents(spark, tables_dir), root, min_df, max_df_ratio)
    return store.read_postings(spark, root)


def index_stats(spark: SparkSession, tables_dir: str, partitions: int = 8, min_df: int = 1,
                max_df_ratio: float = 0.8) -> DataFrame:
    """The stats row stored with an article index, read back as the search jobs read it."""
    root = build_article_index(spark, tables_dir, min_df, max_df_ratio, partitions=partitions)
    return spark.read.schema(store.STATS_SCHEMA).json(f"{root}/stats").select(*store.STATS_COLUMNS)


def doc_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows (doc_id, title) written beside the article index."""
    root = build_article_index(spark, tables_dir)
    return store.read_metadata(spark, root)


def max_docs_documents(docs: DataFrame, max_docs: int) -> DataFrame:
    """The first ``max_docs`` documents by doc_id, title, text (nulls first); all when <= 0.

    A global sort with limit merges the first rows of every task in one task.  The ids
    alone are therefore sorted first, and only rows up to the last id found take part.
    """
    if max_docs <= 0:
        return docs
    ids = docs.select("doc_id").orderBy(F.asc_nulls_first("doc_id")).limit(int(max_docs))
    last = ids.agg(F.max("doc_id")).first()[0]
    docs = docs.filter(F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(last)))
    return docs.orderBy(F.asc_nulls_first("doc_id"), F.asc_nulls_first("title"),
                        F.asc_nulls_first("text")).limit(int(max_docs))


def max_docs_index(spark: SparkSession, tables_dir: str, max_docs: int = 200) -> DataFrame:
    """Postings of an index over only the first ``max_docs`` article documents."""
    good, _ = split_indexable(article_documents(spark, tables_dir))
    root = new_location(spark, "max-docs-index")
    write_index(spark, max_docs_documents(good, max_docs), root)
    return store.read_postings(spark, root)


DEFAULT_SWEEP = (1000, 5000, 10000, 15000, 20000, 25000, 30000, 35000, 40000)


def corpus_size_sweep(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = DEFAULT_SWEEP,
                      min_df: int = 2, max_df_ratio: float = 0.8) -> DataFrame:
    """Index growing prefixes of the corpus (ordered by doc_id, title, text) and report their size.

    The largest prefix is taken once with a bounded top-n sort and cached;
    the window that numbers its rows sees at most ``max(sizes)`` rows, and
    every smaller prefix is a filter on that number.
    """
    good, _ = split_indexable(article_documents(spark, tables_dir))
    largest = max_docs_documents(good, max(int(s) for s in sizes))
    order = Window.orderBy(F.asc_nulls_first("doc_id"), F.asc_nulls_first("title"), F.asc_nulls_first("text"))
    ranked = largest.withColumn("_rank", F.row_number().over(order)).persist()
    rows = []
    try:
        for s in sizes:
            prefix = ranked.filter(F.col("_rank") <= int(s)).drop("_rank")
            build = ix.build_index(prefix, min_df, max_df_ratio)
            try:
                m = build.postings.agg(F.countDistinct("term").alias("terms"),
                                       F.count(F.lit(1)).alias("postings")).first()
                rows.append((int(s), build.total_docs, int(m["terms"]), int(m["postings"])))
            finally:
                build.release()
    finally:
        ranked.unpersist()
    return spark.createDataFrame(rows, "max_docs bigint, total_docs bigint, terms bigint, postings bigint")
