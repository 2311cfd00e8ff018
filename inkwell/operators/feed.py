"""Hygiene of the raw article feed: revisions, lateness, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import terms

LATE_SECONDS = 259_200  # three days

# Order of revisions of one id: later revision, then later load, then greater
# text, then greater title; nulls are lowest in each field.
REVISION_ORDER = ("revised_at", "loaded_at", "text", "title")


def lateness_seconds(df: DataFrame, later: str = "loaded_at", earlier: str = "revised_at"):
    """Seconds from ``earlier`` to ``later`` as a double (microseconds kept)."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1_000_000.0


def utc_date(col: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / 86_400_000_000).cast("int"))


def latest_revisions(articles: DataFrame) -> DataFrame:
    """One row per non-null id: its latest revision and how many rows the id had.

    ``max`` over a struct in revision order picks the latest row; its partial
    aggregation keeps one candidate per id per task, so an id holding a
    large share of the feed does not gather in one task.
    """
    latest = F.max(F.struct(*[F.col(c) for c in REVISION_ORDER])).alias("_latest")
    return (
        articles.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest, F.count(F.lit(1)).alias("revisions"))
        .select("id", "_latest.title", "_latest.text", "_latest.revised_at", "_latest.loaded_at", "revisions")
    )


def quarantine(articles: DataFrame) -> DataFrame:
    """Every row with a rejection ``reason``: ``null_id``, ``null_text`` or null (accepted)."""
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .otherwise(F.lit(None).cast("string"))
    )
    return articles.select("id", "title", "dump_file", "loaded_at", "text", reason.alias("reason"))


def corpus_summary_by_dump(articles: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    n = F.size(terms(F.col("text")))
    rows = articles.select(
        "dump_file",
        "id",
        F.col("text").isNull().alias("_null_text"),
        F.when(F.col("text").isNotNull(), n).alias("_n"),
        (lateness_seconds(articles) > late_seconds).alias("_late"),
    )
    return rows.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("ids"),
        F.sum(F.col("_null_text").cast("long")).alias("null_text"),
        F.sum((F.col("_n") == 0).cast("long")).alias("no_terms"),
        F.avg("_n").alias("mean_terms"),
        F.sum(F.col("_late").cast("long")).alias("late"),
    ).select(
        "dump_file", "rows", "ids",
        F.coalesce("null_text", F.lit(0)).alias("null_text"),
        F.coalesce("no_terms", F.lit(0)).alias("no_terms"),
        "mean_terms",
        F.coalesce("late", F.lit(0)).alias("late"),
    )


def late_articles_report(articles: DataFrame, threshold_seconds: int = LATE_SECONDS) -> DataFrame:
    late = lateness_seconds(articles)
    return (
        articles.select(utc_date("loaded_at").alias("load_date"), late.alias("_late"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("_late") > threshold_seconds).cast("long")).alias("late_rows"),
            F.floor(F.max("_late")).cast("bigint").alias("max_lateness_s"),
        )
    )


def most_revised(articles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids with most rows: rows, distinct texts and share of all rows."""
    total = articles.count()
    per_id = (
        articles.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("text").alias("distinct_texts"))
    )
    top = per_id.orderBy(F.desc("rows"), F.asc("id")).limit(int(k))
    # The top-k table holds at most k rows, so its ranking window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("id"))))
    return ranked.select(
        F.col("rank").cast("int"), "id", "rows", "distinct_texts", (F.col("rows") / F.lit(float(total))).alias("share")
    )
