"""Measure search quality without judgments: where a document ranks in a search for its own title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import query_terms
from inkwell.operators.scoring import own_places


def own_positions(postings: DataFrame, titles: DataFrame, round_digits: int = 6) -> DataFrame:
    """``(doc_id, position, matches)`` for every row of ``titles`` (doc_id, query) whose query has terms.

    ``position`` is one more than the number of documents with a greater rounded
    score, or null if the document itself does not match; ``matches`` counts all
    documents that match.  Queries with the same set of terms are searched once,
    and their matches are counted in blocks of documents, so none becomes a row.
    """
    asked = titles.select("doc_id", F.array_sort(query_terms(F.col("query"))).alias("terms")).filter(F.size("terms") > 0)
    asked = asked.checkpoint(eager=True)
    queries = asked.select("terms").distinct().withColumn("query_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    own = asked.join(queries, "terms").select("query_id", "doc_id")
    places, matches = own_places(postings, queries, own.distinct(), round_digits)
    found = own.join(places, ["query_id", "doc_id"], "left").join(matches, "query_id", "left")
    return found.select("doc_id", "position", F.coalesce("matches", F.lit(0)).alias("matches"))


def quality_summary(positions: DataFrame) -> DataFrame:
    """One row: queries, the shares found first and among the first ten, and the mean reciprocal position."""
    share = lambda condition: F.avg(F.coalesce(condition, F.lit(False)).cast("double"))
    return positions.agg(
        F.count(F.lit(1)).alias("queries"),
        share(F.col("position") == 1).alias("first"),
        share(F.col("position") <= 10).alias("first_ten"),
        F.avg(F.coalesce(1 / F.col("position"), F.lit(0.0))).alias("mean_reciprocal_position"),
    )
