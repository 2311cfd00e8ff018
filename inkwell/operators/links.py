"""Links between pages, and how important they make a page.

The score of a page is the chance to meet a reader there who follows a random
link with probability ``damping`` and goes to a random page otherwise, as well as
from a page without links.  Jumps reach all pages alike, so the scores are those
of a walk that only follows links, scaled to add up to one.  Each step passes on
only what the step before it added, and pages that got nothing drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK = r"\[\[([^\[\]]+)\]\]"
#: Steps between two checkpoints.
STEPS = 4


def page_links(pages: DataFrame) -> DataFrame:
    """``(page_id, target)``: distinct links between different pages.

    ``pages`` has ``page_id``, ``name`` and ``content``.  A link in double square
    brackets leads to the page of exactly that name, the smallest id if several.
    """
    named = pages.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("page_id").alias("target"))
    written = pages.select("page_id", F.explode(F.array_distinct(F.regexp_extract_all("content", F.lit(LINK), 1))).alias("name"))
    return written.join(named, "name").filter("page_id <> target").select("page_id", "target").distinct()


def link_rank(pages: DataFrame, damping: float = 0.85, precision: float = 1e-4) -> DataFrame:
    """``(page_id, links_out, links_in, score)`` of every page; scores are exact to ``precision`` of themselves.

    When no page gained more than ``precision / 2`` of what a jump gives it, what
    is still to come adds at most that share to any score.
    """
    links = page_links(pages).checkpoint(eager=True)
    out = links.groupBy("page_id").agg(F.count(F.lit(1)).alias("links_out"))
    into = links.groupBy(F.col("target").alias("page_id")).agg(F.count(F.lit(1)).alias("links_in"))
    weighted = links.join(out, "page_id").select(
        "page_id", "target", (F.lit(damping) / F.col("links_out")).alias("share")
    ).checkpoint(eager=True)

    gained = pages.select("page_id", F.lit(1.0).alias("gain"))
    total = None
    while True:
        steps = []
        for _ in range(STEPS):
            gained = (
                gained.join(weighted, "page_id")
                .groupBy(F.col("target").alias("page_id"))
                .agg(F.sum(F.col("gain") * F.col("share")).alias("gain"))
            )
            steps.append(gained.withColumn("last", F.lit(False)))
        steps[-1] = gained.withColumn("last", F.lit(True))
        added = steps[0]
        for step in steps[1:]:
            added = added.unionByName(step)
        added = added.checkpoint(eager=True)
        gained = added.filter("last").drop("last")
        total = added if total is None else total.unionByName(added)
        if (gained.agg(F.max("gain")).first()[0] or 0) <= precision / 2:
            break
    score = total.groupBy("page_id").agg(F.sum("gain").alias("gain"))
    ranked = (
        pages.select("page_id")
        .join(score, "page_id", "left")
        .join(out, "page_id", "left")
        .join(into, "page_id", "left")
        .select(
            "page_id",
            F.coalesce("links_out", F.lit(0)).alias("links_out"),
            F.coalesce("links_in", F.lit(0)).alias("links_in"),
            (1 + F.coalesce("gain", F.lit(0.0))).alias("visits"),
        )
        .checkpoint(eager=True)
    )
    visits = ranked.agg(F.sum("visits")).first()[0] or 1.0
    return ranked.select("page_id", "links_out", "links_in", (F.col("visits") / visits).alias("score"))
