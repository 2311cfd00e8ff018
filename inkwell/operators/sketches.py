"""Approximate vocabulary statistics with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_terms(occurrences: DataFrame, group_col: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per group and (group null) overall.

    ``occurrences`` has one row per (group, term) occurrence or pair.
    ``rsd`` is the relative standard deviation of the estimate.
    """
    # Null terms stand for documents without terms; the estimate leaves them out, their groups stay.
    return occurrences.rollup(group_col).agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))


def approx_df_quantiles(df: DataFrame, probabilities: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of document frequency; rank error at most ``1/accuracy`` of the terms."""
    q = df.agg(F.percentile_approx("df", list(probabilities), accuracy).alias("q")).first()["q"]
    spark = df.sparkSession
    return spark.createDataFrame(
        [(float(p), int(v)) for p, v in zip(probabilities, q)], "p double, df_at_p bigint"
    )


def top_terms(df: DataFrame, k: int = 100) -> DataFrame:
    """The k terms of the highest document frequency, ties in order of term."""
    top = df.orderBy(F.desc("df"), F.asc("term")).limit(int(k))
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("df"), F.asc("term"))).cast("int").alias("rank"),
        "term", F.col("df").cast("bigint").alias("est_df"),
    )
