"""Pairs of words that belong together, by the log-likelihood ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import terms


def term_pairs(docs: DataFrame) -> DataFrame:
    """``(term_a, term_b, together)``: how often two terms stand next to each other, in this order."""
    rows = docs.select(terms(F.col("text")).alias("terms")).filter(F.size("terms") > 1)
    last = F.size("terms") - 1
    pairs = F.arrays_zip(F.slice("terms", F.lit(1), last).alias("a"), F.slice("terms", F.lit(2), last).alias("b"))
    each = rows.select(F.explode(pairs).alias("pair")).select(F.col("pair.a").alias("term_a"), F.col("pair.b").alias("term_b"))
    return each.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("together"))


def collocations(docs: DataFrame, k: int = 1000) -> DataFrame:
    """``(rank, term_a, term_b, together, strength)``: the ``k`` pairs that chance explains least.

    Only pairs that occur more often than two independent words would are listed.
    """
    pairs = term_pairs(docs).checkpoint(eager=True)
    total = pairs.agg(F.sum("together")).first()[0] or 0
    first = pairs.groupBy("term_a").agg(F.sum("together").alias("first"))
    second = pairs.groupBy("term_b").agg(F.sum("together").alias("second"))
    n = F.lit(total).cast("long")
    whole = lambda x: x.cast("decimal(19,0)")  # products of counts can pass 64 bits
    attracted = whole(F.col("together")) * whole(n) > whole(F.col("first")) * whole(F.col("second"))

    def cell(count, row, column):
        ratio = count.cast("double") * n / (row.cast("double") * column)
        return F.when(count > 0, count * F.log(ratio)).otherwise(0.0)

    together, a, b = F.col("together"), F.col("first"), F.col("second")
    strength = 2 * (
        cell(together, a, b) + cell(a - together, a, n - b) + cell(b - together, n - a, b)
        + cell(n - a - b + together, n - a, n - b)
    )
    scored = pairs.join(first, "term_a").join(second, "term_b").filter(attracted)
    best = scored.select("term_a", "term_b", "together", F.round(strength, 3).alias("strength"))
    order = F.desc("strength"), F.asc("term_a"), F.asc("term_b")
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(*order))
    return best.orderBy(*order).limit(int(k)).select(rank.alias("rank"), "term_a", "term_b", "together", "strength")
