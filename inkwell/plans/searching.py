"""Search jobs: one query, a query log in one job, and their edge cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.text import query_terms as distinct_terms
from inkwell.operators import index as ix
from inkwell.operators import completion, links, phrase, skipping, snippets, spelling, title_quality
from inkwell.operators import search as sr
from inkwell.plans.indexing import article_documents, build_article_index, latest_documents, page_documents, write_index
from inkwell.plans.tables import read_table
from inkwell.sources import index_store as store
from inkwell.sources.corpus import split_indexable
from inkwell.sources.storage import new_location, shared_dir

DEFAULT_QUERY = "velorin tamask"


def search_written_index(spark: SparkSession, root: str, query: str, top: int = sr.DEFAULT_TOP,
                         round_digits: int | None = None) -> DataFrame:
    """Search an index on storage; stats are read when present and not required."""
    idx = store.open_index(spark, root)
    return sr.search(spark, idx.postings, idx.metadata, query, top, round_digits)


def search_index(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, top: int = sr.DEFAULT_TOP) -> DataFrame:
    """Top-k articles for one keyword query against a freshly written article index."""
    root = build_article_index(spark, tables_dir)
    return search_written_index(spark, root, query, top)


def search_single_term(spark: SparkSession, tables_dir: str, query: str = "velorin", top: int = 10) -> DataFrame:
    return search_index(spark, tables_dir, query, top)


def search_no_match(spark: SparkSession, tables_dir: str, query: str = "zqxv zzqq") -> DataFrame:
    return search_index(spark, tables_dir, query, 10)


def search_stopwords_only(spark: SparkSession, tables_dir: str, query: str = "The and OF it") -> DataFrame:
    """A stopword-only query on the article index: it has no terms, so no postings are read."""
    return search_index(spark, tables_dir, query, 10)


def search_duplicate_ids(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, top: int = 50) -> DataFrame:
    return search_index(spark, tables_dir, query, top)


def search_ranked_text(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, top: int = 10) -> DataFrame:
    """Printable ranking: score rounded half-up to 6 decimals (and ranked on it), terms joined."""
    root = build_article_index(spark, tables_dir)
    ranked = search_written_index(spark, root, query, top, round_digits=6)
    return ranked.select("rank", "doc_id", "score", F.array_join("matched_terms", ", ").alias("terms"), "title")


def search_pages(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, top: int = 10) -> DataFrame:
    root = new_location(spark, "pages-index")
    write_index(spark, page_documents(spark, tables_dir), root, 2, 0.8)
    return search_written_index(spark, root, query, top)


def search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request against the article index, in one job."""
    root = build_article_index(spark, tables_dir)
    idx = store.open_index(spark, root)
    requests = read_table(spark, tables_dir, "search_requests")
    return sr.search_batch(spark, idx.postings, idx.metadata, requests)


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms (first-occurrence order) and buckets of every logged query."""
    return sr.request_terms(read_table(spark, tables_dir, "search_requests"))


def _pages_index(spark: SparkSession, tables_dir: str) -> store.StoredIndex:
    root = new_location(spark, "pages-index")
    write_index(spark, page_documents(spark, tables_dir), root, 2, 0.8)
    return store.open_index(spark, root)


def search_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged query as a phrase: the pages that hold its terms side by side, in order."""
    pages = read_table(spark, tables_dir, "wiki_pages")
    postings = _pages_index(spark, tables_dir).postings.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    positions = ix.term_positions(ix.spread(pages), "page_id", "content").withColumnRenamed("page_id", "doc_id")
    found = phrase.search_phrases(
        positions.checkpoint(eager=True),
        postings,
        pages.select(F.col("page_id").alias("doc_id"), F.col("name").alias("title")),
        read_table(spark, tables_dir, "search_requests"),
    )
    return found.withColumnRenamed("doc_id", "page_id")


def suggest_query_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar known term for each searched term that no article contains."""
    shared_dir(spark)
    good, _ = split_indexable(article_documents(spark, tables_dir))
    vocabulary = ix.document_frequency(ix.term_statistics(ix.spread(good))).checkpoint(eager=True)
    asked = read_table(spark, tables_dir, "search_requests").select(F.explode(distinct_terms(F.col("query_text"))).alias("term"))
    unknown = asked.groupBy("term").agg(F.count(F.lit(1)).alias("requests")).join(vocabulary, "term", "left_anti")
    return spelling.suggest_terms(unknown, vocabulary)


def page_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from and to each fetched page, and the importance they give it."""
    shared_dir(spark)
    return links.link_rank(read_table(spark, tables_dir, "wiki_pages"))


def title_search_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each page ranks in a search for its own title, among all pages that match."""
    index = _pages_index(spark, tables_dir)
    pages = read_table(spark, tables_dir, "wiki_pages").filter(F.col("content").isNotNull())
    own = pages.select(F.col("page_id").cast("string").alias("doc_id"), F.col("name").alias("query"))
    found = title_quality.own_positions(index.postings, own)
    return found.select(F.col("doc_id").cast("bigint").alias("page_id"), "position", "matches")


def search_skip_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the query log from blocks of postings, and report how many postings each request needed.

    The ranked results (request_id, rank, doc_id, score) are written beside the blocks.
    """
    index, root = new_location(spark, "latest-index"), new_location(spark, "posting-blocks")
    write_index(spark, latest_documents(spark, tables_dir), index)
    blocks = skipping.posting_blocks(store.read_postings(spark, index).select("term", "doc_id", "tfidf"))
    blocks.write.parquet(f"{root}/blocks")
    requests = read_table(spark, tables_dir, "search_requests")
    results, readings = skipping.search_blocks(spark.read.parquet(f"{root}/blocks"), requests)
    results.write.parquet(f"{root}/results")
    return skipping.reading_report(spark.read.parquet(f"{root}/results"), readings)


def search_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged query with one entry per article and the passage that covers the query best."""
    root, docs = new_location(spark, "latest-index"), latest_documents(spark, tables_dir)
    write_index(spark, docs, root)
    return snippets.search_snippets(docs, store.read_postings(spark, root), read_table(spark, tables_dir, "search_requests"))


def complete_queries(spark: SparkSession, tables_dir: str, longest: int = 20, k: int = 10) -> DataFrame:
    """The most frequent logged queries for each beginning that a user may type."""
    shared_dir(spark)
    return completion.complete_queries(read_table(spark, tables_dir, "search_requests"), longest, k)
