"""The completion table of a search box."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import normalized_query
from inkwell.operators.ordering import with_places


def complete_queries(requests: DataFrame, longest: int = 20, k: int = 10) -> DataFrame:
    """``(typed, rank, query, requests)``: the ``k`` most frequent queries for each beginning of up to ``longest`` characters.

    Queries are normalized first, and equally frequent ones are in alphabetical
    order.  Queries can be long and each has many beginnings, so a query is
    represented by its place in that order until the ranking is done.
    """
    query = normalized_query(F.col("query_text"))
    counted = requests.select(query.alias("query")).filter(F.col("query") != "").groupBy("query")
    placed = with_places(counted.agg(F.count(F.lit(1)).alias("requests")), "query")
    start = F.substring("query", 1, int(longest))
    lengths = F.explode(F.sequence(F.lit(1), F.length("start")))
    beginnings = (
        placed.select("place", "requests", start.alias("start"))
        .select("place", "requests", "start", lengths.alias("n"))
        .select("place", "requests", F.substr("start", F.lit(1), F.col("n")).alias("typed"))
    )
    order = Window.partitionBy("typed").orderBy(F.desc("requests"), "place")
    ranked = beginnings.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= int(k))
    return ranked.drop("requests").join(placed, "place").select("typed", "rank", "query", "requests")
