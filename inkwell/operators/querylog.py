"""Analyses of the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import normalized_query, query_terms, terms

LATE_LOG_SECONDS = 600


def query_log_summary(requests: DataFrame, late_seconds: int = LATE_LOG_SECONDS) -> DataFrame:
    """Per client (trimmed, lower-cased): volume, sessions, unusable queries, depth, late arrivals."""
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1_000_000.0 > late_seconds
    rows = requests.select(
        F.lower(F.trim(F.col("client"))).alias("client"),
        "session_id",
        F.col("query_text").isNull().alias("_null_q"),
        (F.col("query_text").isNotNull() & (F.size(terms(F.col("query_text"))) == 0)).alias("_no_terms"),
        "top_k",
        late.alias("_late"),
    )
    return rows.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("session_id").alias("sessions"),
        F.sum(F.col("_null_q").cast("long")).alias("null_queries"),
        F.sum(F.col("_no_terms").cast("long")).alias("no_term_queries"),
        F.avg("top_k").alias("mean_top_k"),
        F.sum(F.col("_late").cast("long")).alias("late"),
    )


def popular_queries(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most sent normalized queries, with distinct sessions."""
    q = normalized_query(F.col("query_text"))
    counted = (
        requests.select(q.alias("query"), "session_id")
        .filter(F.col("query").isNotNull() & (F.col("query") != ""))
        .groupBy("query")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("session_id").alias("sessions"))
    )
    top = counted.orderBy(F.desc("requests"), F.asc("query")).limit(int(k))
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("query"))).cast("int").alias("rank"),
        "query", "requests", "sessions",
    )


def zero_result_queries(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Requests whose query finds nothing, per normalized text.

    A query finds nothing when it has no terms or none of its terms has a
    posting, i.e. none is in the index vocabulary.  Distinct (query, term)
    pairs are checked against the vocabulary with a semi join, so each
    distinct query text is looked up once.
    """
    req = requests.select(
        F.coalesce(normalized_query(F.col("query_text")), F.lit("")).alias("query"),
        query_terms(F.col("query_text")).alias("terms"),
    )
    per_text = req.groupBy("query", "terms").agg(F.count(F.lit(1)).alias("requests"))
    qt = per_text.select("query", "terms", F.explode("terms").alias("term")).distinct()
    found = qt.join(vocabulary.select("term"), "term", "left_semi").select("query", "terms").distinct()
    zero = per_text.join(found, ["query", "terms"], "left_anti")
    return zero.groupBy("query").agg(
        F.sum("requests").alias("requests"),
        F.bool_and(F.size("terms") == 0).alias("no_terms"),
    )


def query_term_coverage(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per request with terms: distinct terms, how many are indexed, and the ratio."""
    req = requests.select("request_id", query_terms(F.col("query_text")).alias("terms")).filter(F.size("terms") > 0)
    texts = req.select("terms").distinct()
    per_text = (
        texts.select("terms", F.explode("terms").alias("term"))
        .join(vocabulary.select("term", F.lit(1).alias("_in")), "term", "left")
        .groupBy("terms")
        .agg(F.count("_in").alias("indexed"))
    )
    return req.join(per_text, "terms").select(
        "request_id",
        F.size("terms").cast("int").alias("n_terms"),
        F.col("indexed").cast("int").alias("indexed"),
        (F.col("indexed") / F.size("terms")).alias("coverage"),
    )
