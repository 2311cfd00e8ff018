"""Jobs that maintain indexes and curate the corpus: updates, deletions, merges,
duplicates, similarity, per-language indexes and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.text import terms
from inkwell.operators import duplicates as dup
from inkwell.operators import collocations, feed, revisions
from inkwell.operators import index as ix
from inkwell.operators import maintenance, sketches
from inkwell.plans.indexing import DEFAULT_DESCRIPTION, article_documents, latest_documents, write_index
from inkwell.plans.tables import read_table
from inkwell.sources import index_store as store
from inkwell.sources import json_index, segments
from inkwell.sources.corpus import canonical_documents, split_indexable
from inkwell.sources.storage import new_location, shared_dir, stored_bytes
from inkwell.sources.versioned import VersionedTable, latest_by_key

# ---------------------------------------------------------------- index maintenance


def _articles_as_docs(articles: DataFrame) -> DataFrame:
    return canonical_documents(articles)


def incremental_index_update(spark: SparkSession, tables_dir: str, cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Index rows loaded before the cutoff, then add the later rows as one batch (twice: no-op)."""
    articles = read_table(spark, tables_dir, "articles")
    cut = F.to_timestamp(F.lit(cutoff))
    old = _articles_as_docs(articles.filter(F.col("loaded_at") < cut))
    new = _articles_as_docs(articles.filter(F.col("loaded_at") >= cut))
    root = new_location(spark, "incremental-index")
    write_index(spark, old, root, keep_statistics=True)
    batch = f"loaded_at>={cutoff}"
    maintenance.add_documents(spark, root, new, batch)
    maintenance.add_documents(spark, root, new, batch)
    return store.read_postings(spark, root, store.read_stats(spark, root))


def delete_articles_from_index(spark: SparkSession, tables_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Index all articles, then remove the given ids (default: ids ending in '7')."""
    articles = read_table(spark, tables_dir, "articles")
    root = new_location(spark, "delete-index")
    write_index(spark, _articles_as_docs(articles), root, keep_statistics=True)
    if ids is None:
        gone = articles.filter(F.substring("id", -1, 1) == "7").select(F.col("id").alias("doc_id")).distinct()
        batch = "delete:ids-ending-7"
    else:
        gone = spark.createDataFrame([(i,) for i in ids], "doc_id string")
        batch = "delete:" + ",".join(sorted(ids))
    maintenance.remove_documents(spark, root, gone, batch)
    return store.read_postings(spark, root, store.read_stats(spark, root))


ARTICLE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)


def merge_batches(spark: SparkSession, table: VersionedTable, feed_rows: DataFrame, batch_col: str,
                  batches: list[str]) -> int | None:
    """Merge the feed rows of the given (not yet applied) batches into the keyed table.

    Rows with a null id are rejected.  Batches already recorded are skipped,
    so re-applying a batch is a no-op.  Returns the new version, or None.
    """
    pending = [b for b in batches if b not in table.applied_batches()]
    if not pending:
        return None
    rows = feed_rows.filter(F.col(batch_col).isin(pending) & F.col("id").isNotNull())
    cols = [f.name for f in ARTICLE_TABLE_SCHEMA.fields]
    merged = latest_by_key(table.current().select(*cols).unionByName(rows.select(*cols)), "id", feed.REVISION_ORDER)
    return table.commit(merged, pending)


def upsert_articles_merge(spark: SparkSession, tables_dir: str, batches_per_commit: int = 30) -> DataFrame:
    """Merge the daily dumps (by UTC load date) into a table keyed by id, in date order.

    Pending days are merged ``batches_per_commit`` at a time (each commit is
    one merge job; merging is order-independent within the latest-revision
    order, so a commit of several days equals applying them one by one).
    The last commit is re-applied to show that replays change nothing.
    """
    articles = read_table(spark, tables_dir, "articles").withColumn(
        "_batch", F.date_format(feed.utc_date("loaded_at"), "yyyy-MM-dd")
    )
    days = sorted(r["_batch"] for r in articles.select("_batch").distinct().collect())
    table = VersionedTable(spark, new_location(spark, "articles-by-id"), ARTICLE_TABLE_SCHEMA)
    for i in range(0, len(days), batches_per_commit):
        merge_batches(spark, table, articles, "_batch", days[i:i + batches_per_commit])
    merge_batches(spark, table, articles, "_batch", days[-batches_per_commit:])
    return table.current().select("id", "title", "text", "revised_at", "loaded_at")


# ---------------------------------------------------------------- other index builds


def index_latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index over the latest revision of each id (one document per id)."""
    root = new_location(spark, "latest-index")
    write_index(spark, latest_documents(spark, tables_dir), root)
    return store.read_postings(spark, root)


def article_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic terms of each article, by TF-IDF over the latest revisions."""
    return ix.top_terms(index_latest_revisions(spark, tables_dir), k)


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each revision of an article changed, how long it stood and which earlier text it restored."""
    shared_dir(spark)
    return revisions.revision_history(read_table(spark, tables_dir, "articles"))


def term_collocations(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` pairs of neighbouring terms in the latest revisions that belong together most."""
    shared_dir(spark)
    return collocations.collocations(latest_documents(spark, tables_dir), k)


def index_segments(spark: SparkSession, tables_dir: str, days_per_segment: int = 31) -> DataFrame:
    """Add the daily loads in date order to an index kept in segments, and report its growth day by day.

    A backlog is written ``days_per_segment`` days at a time.  Each day stays a batch
    of its own, after which the index can be read; segments of similar size are merged.
    """
    articles = read_table(spark, tables_dir, "articles").withColumn(
        "batch", F.date_format(feed.utc_date("loaded_at"), "yyyy-MM-dd")
    )
    days = sorted(row["batch"] for row in articles.select("batch").distinct().collect() if row["batch"])
    docs = articles.filter(F.col("text").isNotNull()).select(F.col("id").alias("doc_id"), "title", "text", "batch")
    root = new_location(spark, "daily-segments")
    for start in range(0, len(days), days_per_segment):
        segments.add_batches(spark, root, docs, days[start:start + days_per_segment])
        segments.merge_alike(spark, root, clean_up=True)
    return segments.index_growth(spark, root).withColumnRenamed("batch", "load_date").withColumn(
        "load_date", F.col("load_date").cast("date")
    )


def index_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and bytes of the whole article index, in the layout that searches read and as plain JSON."""
    own, plain = new_location(spark, "index"), new_location(spark, "json-index")
    write_index(spark, article_documents(spark, tables_dir), own)
    index = store.open_index(spark, own)
    json_index.write_json_index(spark, index, plain)
    copy = json_index.read_json_index(spark, plain)
    rows = [
        (layout, postings.count(), metadata.count(), stored_bytes(spark, root))
        for layout, root, postings, metadata in (("own", own, index.postings, index.metadata), ("json", plain, *copy))
    ]
    sizes = spark.createDataFrame(rows, "layout string, postings long, documents long, bytes long")
    return sizes.withColumn("size_kb", F.ceil(F.col("bytes") / 1024))


def index_by_language(spark: SparkSession, tables_dir: str, min_df: int = 1, max_df_ratio: float = 0.8) -> DataFrame:
    """A separate TF-IDF index per page language (null language is 'und'), written by language and bucket."""
    pages = read_table(spark, tables_dir, "wiki_pages")
    canon = pages.filter(F.col("content").isNotNull()).select(
        F.col("page_id").cast("string").alias("doc_id"),
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.col("content").alias("text"),
    )
    postings = ix.build_grouped(ix.spread(canon), "lang", min_df, max_df_ratio)
    root = new_location(spark, "language-index")
    postings.sortWithinPartitions("lang", "bucket", "term").write.partitionBy("lang", "bucket").parquet(root)
    schema = T.StructType([T.StructField("lang", T.StringType())] + list(ix.POSTINGS_SCHEMA.fields))
    return spark.read.schema(schema).parquet(root).select(*[f.name for f in schema.fields])


def save_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write into an empty location, again without overwrite (refused), then with overwrite and min_df 2."""
    docs = article_documents(spark, tables_dir)
    root = new_location(spark, "save-mode-index")

    def postings_now() -> int:
        return store.read_postings(spark, root).count() if store.read_stats(spark, root) else 0

    rows = []
    for attempt, overwrite, min_df in ((1, False, 1), (2, False, 1), (3, True, 2)):
        try:
            write_index(spark, docs, root, min_df=min_df, mode="overwrite" if overwrite else "error")
            ok = True
        except FileExistsError:
            ok = False
        rows.append((attempt, overwrite, ok, postings_now()))
    return spark.createDataFrame(rows, "attempt int, overwrite boolean, succeeded boolean, postings bigint")


def export_index_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write postings and metadata as JSON Lines (stats as one JSON object) and read them back."""
    root = new_location(spark, "json-index")
    write_index(spark, article_documents(spark, tables_dir), root, json_layout=True,
                description=DEFAULT_DESCRIPTION + " (JSON Lines layout)")
    return store.read_postings(spark, root, json_layout=True)


# ---------------------------------------------------------------- duplicates and similarity


def _latest(spark, tables_dir):
    return feed.latest_revisions(read_table(spark, tables_dir, "articles"))


def exact_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dup.exact_duplicate_groups(_latest(spark, tables_dir))


def near_duplicate_articles(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    shared_dir(spark)
    return dup.near_duplicate_pairs(_latest(spark, tables_dir), threshold)


def near_duplicate_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    shared_dir(spark)
    return dup.near_duplicate_group_table(_latest(spark, tables_dir), threshold)


def minhash_near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    shared_dir(spark)
    return dup.minhash_pairs(_latest(spark, tables_dir), threshold)


def similar_articles(spark: SparkSession, tables_dir: str, source_id: str | None = None, k: int = 10) -> DataFrame:
    """Ten most similar articles to one article, by cosine of latest-revision TF-IDF vectors."""
    root = new_location(spark, "latest-index")
    write_index(spark, latest_documents(spark, tables_dir), root)
    postings = store.read_postings(spark, root)
    if source_id is None:
        first = postings.agg(F.min("doc_id")).first()[0]
        if first is None:
            return spark.createDataFrame([], "rank int, doc_id string, cosine double")
        source_id = first
    return dup.cosine_neighbours(postings, source_id, k)


# ---------------------------------------------------------------- approximate statistics


def _article_pairs(spark, tables_dir):
    good, _ = split_indexable(article_documents(spark, tables_dir))
    return ix.term_statistics(ix.spread(good))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size per dump file and overall (dump_file null).

    Rows without an id or a text add no terms, but their dump file keeps its row.
    """
    usable = F.when(F.col("id").isNotNull(), F.col("text"))
    occ = read_table(spark, tables_dir, "articles").select(
        "dump_file", F.explode_outer(F.array_distinct(terms(usable))).alias("term")
    )
    return sketches.approx_distinct_terms(occ, "dump_file")


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k terms in the most documents.

    The counts are exact: they are summed per task before the shuffle, and
    finding the distinct (term, document) pairs costs more than counting them.
    """
    return sketches.top_terms(ix.document_frequency(_article_pairs(spark, tables_dir)), k)


def approx_df_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_df_quantiles(ix.document_frequency(_article_pairs(spark, tables_dir)))


# ---------------------------------------------------------------- topics


def kmeans_article_clusters(spark: SparkSession, tables_dir: str, k: int = 8, features: int = 1 << 18) -> DataFrame:
    """Cluster the latest revision of each article by its unit-length TF-IDF vector (k-means)."""
    from inkwell.operators import topics

    shared_dir(spark)
    return topics.kmeans_clusters(latest_documents(spark, tables_dir), k, features)


def lda_topics(spark: SparkSession, tables_dir: str, k: int = 10, features: int = 1 << 18) -> DataFrame:
    """Topic mixture of the latest revision of each article under an LDA model of k topics."""
    from inkwell.operators import topics

    shared_dir(spark)
    mixtures, _ = topics.lda_topics(latest_documents(spark, tables_dir), k, features)
    return mixtures
