"""Connected components of a graph whose links may outgrow any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches


def _star(links: DataFrame) -> DataFrame:
    """Point every node of ``links`` (node, other), and its others, to the least of them."""
    least = links.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for every node of ``links`` (a, b).

    Large and small stars take turns until nothing changes.  The number of turns
    grows with the logarithm of the graph's size, not with its diameter.
    """
    known = batches.saved(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    before = None
    while True:
        both = known.unionByName(known.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both).filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = large.filter("node <> other").distinct()
        small = _star(large)
        known = batches.saved(
            small.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(small.select("node", F.col("low").alias("other")))
            .filter("node <> other")
            .distinct(),
            "links",
        )
        now = known.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return known.select("node", F.col("other").alias("component"))
        before = now
