"""Jobs over the corpus, its vocabulary, the feed, the query log and the benchmark log.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.operators import feed, querylog, timing
from inkwell.operators import index as ix
from inkwell.operators.cumulative import cumulative_sum
from inkwell.plans.indexing import article_documents, build_article_index
from inkwell.plans.tables import read_table
from inkwell.sources import corpus
from inkwell.sources import index_store as store
from inkwell.sources.corpus import split_indexable
from inkwell.sources.storage import shared_dir

# ---------------------------------------------------------------- corpus roles


def canonical_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows as canonical documents; rows without text dropped, repeats kept."""
    return article_documents(spark, tables_dir)


def canonical_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages as canonical documents: page_id (before url), name, content."""
    return corpus.canonical_documents(read_table(spark, tables_dir, "wiki_pages"))


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which column takes the id, title and text role in each corpus table."""
    names = ("articles", "wiki_pages", "search_requests")
    return corpus.column_roles(spark, {n: read_table(spark, tables_dir, n) for n in names})


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the article table as read; no data is scanned."""
    return corpus.schema_report(spark, read_table(spark, tables_dir, "articles"))


def quarantine_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article row with its rejection reason; rejected rows are also written aside.

    Rejected rows go to a quarantine table and accepted rows on to
    indexing, under a fresh location of the shared folder.
    """
    from inkwell.sources.storage import new_location

    checked = feed.quarantine(read_table(spark, tables_dir, "articles"))
    root = new_location(spark, "quarantine")
    checked.filter(F.col("reason").isNotNull()).write.parquet(f"{root}/rejected")
    checked.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{root}/accepted")
    rejected = spark.read.parquet(f"{root}/rejected")
    accepted = spark.read.parquet(f"{root}/accepted").withColumn("reason", F.lit(None).cast("string"))
    cols = ["id", "title", "dump_file", "loaded_at", "reason"]
    return rejected.select(*cols).unionByName(accepted.select(*cols))


# ---------------------------------------------------------------- page text


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "wiki_pages").filter(F.col("content").isNotNull())


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded tokens of each page before stopword removal, with positions."""
    out = ix.term_positions(_pages(spark, tables_dir), "page_id", "content", stopwords=False)
    return out.select("page_id", F.col("pos").cast("int"), F.col("term").alias("token"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of each page (stopwords removed) with positions counted after removal."""
    out = ix.term_positions(_pages(spark, tables_dir), "page_id", "content")
    return out.select("page_id", F.col("pos").cast("int"), "term")


def doc_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.row_lengths(_pages(spark, tables_dir), "page_id", "content")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in each page; page ids are unique, so no shuffle."""
    return ix.row_term_counts(_pages(spark, tables_dir), "page_id", "content")


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.row_term_frequency(_pages(spark, tables_dir), "page_id", "content")


# ---------------------------------------------------------------- vocabulary


def _article_statistics(spark, tables_dir) -> DataFrame:
    good, _ = split_indexable(article_documents(spark, tables_dir))
    return ix.term_statistics(ix.spread(good))


def tf_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf per (doc_id, term) summed over all rows of an id, and rows containing the term."""
    stats = _article_statistics(spark, tables_dir)
    return stats.filter(F.col("term").isNotNull()).select(
        "doc_id", "term", "tf", F.col("rows").alias("rows_with_term")
    )


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.document_frequency(_article_statistics(spark, tables_dir))


def _df_and_n(spark, tables_dir):
    # Reliable checkpoint: N and df then read the statistics once computed.
    shared_dir(spark)
    stats = _article_statistics(spark, tables_dir).checkpoint(eager=True)
    n = ix.corpus_size(stats)
    return stats, ix.document_frequency(stats), n


def df_band(spark: SparkSession, tables_dir: str, min_df: int = 2, max_df_ratio: float = 0.2) -> DataFrame:
    """Every term with its df, the band's upper end and whether the band keeps it."""
    _, df, n = _df_and_n(spark, tables_dir)
    return ix.df_band(df, n, min_df, max_df_ratio)


def idf(spark: SparkSession, tables_dir: str, min_df: int = 1, max_df_ratio: float = 0.8) -> DataFrame:
    _, df, n = _df_and_n(spark, tables_dir)
    return ix.vocabulary(df, n, min_df, max_df_ratio)


def top_terms_by_df(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most widespread terms: rank, term, df and share of the corpus."""
    _, df, n = _df_and_n(spark, tables_dir)
    top = df.orderBy(F.desc("df"), F.asc("term")).limit(int(k))
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("df"), F.asc("term"))).cast("int").alias("rank"),
        "term", "df", (F.col("df") / F.lit(float(n))).alias("share"),
    )


def df_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many terms occur in exactly d documents, with the running total."""
    df = ix.document_frequency(_article_statistics(spark, tables_dir))
    hist = df.groupBy("df").agg(F.count(F.lit(1)).alias("terms"))
    return cumulative_sum(hist, "df", "terms", "cumulative_terms").select("df", "terms", "cumulative_terms")


def empty_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doc ids all of whose rows yield no terms, with their number of rows."""
    stats = _article_statistics(spark, tables_dir)
    per_doc = stats.groupBy("doc_id").agg(
        F.sum(F.when(F.col("term").isNull(), F.col("rows"))).alias("rows"),
        F.count("term").alias("_terms"),
    )
    return per_doc.filter(F.col("_terms") == 0).select("doc_id", F.col("rows").cast("bigint"))


def bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, distinct terms and distinct documents per bucket of the written index."""
    root = build_article_index(spark, tables_dir)
    postings = store.read_postings(spark, root)
    return postings.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("term").alias("terms"),
        F.countDistinct("doc_id").alias("docs"),
    )


def index_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of the written article index per bucket folder."""
    root = build_article_index(spark, tables_dir)
    return store.index_size(spark, root)


# ---------------------------------------------------------------- feed


def latest_revision_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.latest_revisions(read_table(spark, tables_dir, "articles"))


def corpus_summary_by_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.corpus_summary_by_dump(read_table(spark, tables_dir, "articles"))


def late_articles_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = feed.LATE_SECONDS) -> DataFrame:
    return feed.late_articles_report(read_table(spark, tables_dir, "articles"), threshold_seconds)


def most_revised_articles(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return feed.most_revised(read_table(spark, tables_dir, "articles"), k)


# ---------------------------------------------------------------- query log


def query_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return querylog.query_log_summary(read_table(spark, tables_dir, "search_requests"))


def popular_queries(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return querylog.popular_queries(read_table(spark, tables_dir, "search_requests"), k)


def zero_result_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged queries that find nothing in the article index, per normalized text."""
    root = build_article_index(spark, tables_dir)
    vocab = store.read_vocabulary(spark, root)
    return querylog.zero_result_queries(read_table(spark, tables_dir, "search_requests"), vocab)


def query_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = build_article_index(spark, tables_dir)
    vocab = store.read_vocabulary(spark, root)
    return querylog.query_term_coverage(read_table(spark, tables_dir, "search_requests"), vocab)


# ---------------------------------------------------------------- benchmark log


def timing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.timing_summary(read_table(spark, tables_dir, "timing_runs"))


def partition_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.partition_speedup(read_table(spark, tables_dir, "timing_runs"))


def build_time_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.build_time_fit(read_table(spark, tables_dir, "timing_runs"))
