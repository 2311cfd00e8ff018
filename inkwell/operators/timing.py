"""Summaries of the benchmark log: one row per timed run of an index build or search.

Rows written twice share a ``run_id`` and count once; failed runs have a
null time and are left out of the time statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("run_number", T.IntegerType()),
        T.StructField("time_seconds", T.DoubleType()),
        T.StructField("size_kb", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def read_timing_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Timing rows of CSV files with a header row, whatever the order of their columns.

    Each path (a file or a folder) has one header.  Columns are found by name;
    those that a file lacks are null.
    """
    parts = []
    for path in paths:
        raw = spark.read.options(header=True, multiLine=True, escape='"', nullValue="\u0000", emptyValue="").csv(path)
        parts.append(raw.select(*(
            (F.col(f.name).try_cast(f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in TIMING_SCHEMA.fields
        )))
    return reduce(DataFrame.unionByName, parts)


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (copies of a row share their run_id); rows of published logs have none and all count."""
    numbered = runs.filter(F.col("run_id").isNotNull()).dropDuplicates(["run_id"])
    return numbered.unionByName(runs.filter(F.col("run_id").isNull()))


def timing_summary(runs: DataFrame) -> DataFrame:
    """Per (experiment, value): runs, mean and sample std of seconds, mean size."""
    return (
        distinct_runs(runs)
        .groupBy("experiment", "value")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("time_seconds").alias("mean_seconds"),
            F.stddev_samp("time_seconds").alias("std_seconds"),
            F.avg("size_kb").alias("mean_size_kb"),
        )
    )


def _std(col: str):
    # Sample deviation needs two values; Spark gives null for one value.
    return F.when(F.count(col) >= 2, F.stddev_samp(col))


def partition_speedup(runs: DataFrame, experiment: str = "partitions") -> DataFrame:
    """Speed-up of each partition count against the smallest partition count."""
    per = (
        distinct_runs(runs.filter(F.col("experiment") == experiment))
        .withColumn("partitions", F.col("value").try_cast("int"))
        .groupBy("partitions")
        .agg(F.avg("time_seconds").alias("mean_seconds"), _std("time_seconds").alias("std_seconds"))
    )
    # One row per swept setting: a handful of rows, so the global window is cheap.
    baseline = F.first("mean_seconds").over(
        Window.orderBy(F.asc_nulls_last("partitions")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return per.select(
        F.col("partitions").cast("int"), "mean_seconds", "std_seconds",
        (baseline / F.col("mean_seconds")).alias("speedup"),
    )


def build_time_fit(runs: DataFrame, experiment: str = "corpus_size") -> DataFrame:
    """Ordinary least squares of seconds on corpus size: slope, intercept and r^2."""
    pts = (
        distinct_runs(runs.filter((F.col("experiment") == experiment) & F.col("time_seconds").isNotNull()))
        .select(F.col("value").try_cast("double").alias("x"), F.col("time_seconds").alias("y"))
        .filter(F.col("x").isNotNull())
    )
    m = pts.agg(
        F.count(F.lit(1)).alias("runs"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.countDistinct("x").alias("nx"),
    )
    ok = F.col("nx") >= 2
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    r2 = F.when(ok, F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0)))
    return m.select(
        F.col("runs").cast("bigint"),
        slope.alias("slope_s_per_doc"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept_s"),
        r2.alias("r2"),
    )
