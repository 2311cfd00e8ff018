"""How articles changed from revision to revision.

One id can hold a large share of the feed, so no step gathers all revisions of an
id.  The feed is sorted into ranges, each id's revisions are compared within a
range, and the few ids that go on in the next range take over what the range
before ended with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import query_terms as distinct_terms
from inkwell.operators.feed import REVISION_ORDER
from inkwell.operators.ordering import sorted_range, with_places


def revision_history(articles: DataFrame) -> DataFrame:
    """One row per revision: ``(id, revision, revised_at, replaced_at, terms_added, terms_removed, restores)``.

    Rows that agree in everything but their dump file are one revision, and rows
    without id are left out.  Revisions count from 1 in the order of
    :data:`REVISION_ORDER`.  ``replaced_at`` is when the next one was made.
    Terms are compared with the revision before; a null text has none.
    ``restores`` is the latest earlier revision with exactly the same text, and
    null where the revision just before has that text already.
    """
    feed = articles.filter(F.col("id").isNotNull()).select("id", *REVISION_ORDER).distinct()
    placed = with_places(feed, "id", *REVISION_ORDER)
    rows = placed.select(
        "id", "revised_at", "place", sorted_range(F.col("place")).alias("range"),
        F.sha2("text", 256).alias("digest"), distinct_terms(F.col("text")).alias("terms"),
    )
    inside = Window.partitionBy("id", "range").orderBy("place")
    compared = rows.select(
        "id", "range", "revised_at", "digest", "terms",
        F.row_number().over(inside).alias("number"),
        F.lead("revised_at").over(inside).alias("replaced_at"),
        F.lag(F.struct("digest", "terms")).over(inside).alias("before"),
    )
    edges = _edges(placed)
    before = F.coalesce("before", "edge_before")
    old = F.coalesce(before["terms"], F.array().cast("array<string>"))
    numbered = compared.join(edges, ["id", "range"], "left").select(
        "id", "range", "revised_at", "digest",
        (F.col("number") + F.coalesce("earlier", F.lit(0))).cast("int").alias("revision"),
        F.coalesce("replaced_at", "edge_after").alias("replaced_at"),
        F.size(F.array_except("terms", old)).cast("long").alias("terms_added"),
        F.size(F.array_except(old, "terms")).cast("long").alias("terms_removed"),
        before["digest"].eqNullSafe(F.col("digest")).alias("kept"),
    ).checkpoint(eager=True)

    same_text = Window.partitionBy("id", "digest", "range").orderBy("revision")
    ranges = Window.partitionBy("id", "digest").orderBy("range")
    carried = (
        numbered.join(F.broadcast(edges.select("id", "range")), ["id", "range"], "left_semi")
        .groupBy("id", "digest", "range")
        .agg(F.max("revision").alias("last"))
        .select("id", "digest", "range", F.lag("last").over(ranges).alias("carried"))
    )
    earlier = F.coalesce("latest", "carried")
    return (
        numbered.withColumn("latest", F.lag("revision").over(same_text))
        .join(carried, ["id", "digest", "range"], "left")
        .select(
            "id", "revision", "revised_at", "replaced_at", "terms_added", "terms_removed",
            F.when(F.col("digest").isNotNull() & ~F.col("kept"), earlier).alias("restores"),
        )
    )


def _edges(placed: DataFrame) -> DataFrame:
    """What ids spread over several ranges take over from the ranges beside each: at most two rows a range."""
    rows = placed.withColumn("range", sorted_range(F.col("place")))
    parts = rows.groupBy("id", "range").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    spread = parts.withColumn("ranges", F.count(F.lit(1)).over(Window.partitionBy("id"))).filter("ranges > 1")
    ends = spread.select("id", "range", "n", F.explode(F.array_distinct(F.array("first", "last"))).alias("place"))
    # At most four rows a range.
    texts = placed.select("place", "revised_at", "text").join(F.broadcast(ends), "place").groupBy("id", "range", "n").agg(
        F.min_by("revised_at", "place").alias("starts"),
        F.max_by(F.struct("text"), "place").alias("ends"),
    )
    order = Window.partitionBy("id").orderBy("range")
    before = F.lag("ends").over(order)
    return texts.select(
        "id", "range",
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.lead("starts").over(order).alias("edge_after"),
        before.alias("before"),
    ).select(
        "id", "range", "earlier", "edge_after",
        F.when(
            F.col("before").isNotNull(),
            F.struct(F.sha2("before.text", 256).alias("digest"), distinct_terms(F.col("before.text")).alias("terms")),
        ).alias("edge_before"),
    ).checkpoint(eager=True)
