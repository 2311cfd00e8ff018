"""A keyed Parquet table that is replaced version by version.

Each commit writes a complete new version under ``<root>/v=<n>`` and then
appends one line to ``<root>/_commits`` naming the version and the batches
it applied.  Readers take the highest committed version, so a version
whose commit line was never written (a crash mid-write) is ignored, and a
restart resumes after the last recorded batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.IntegerType()), T.StructField("batches", T.ArrayType(T.StringType()))]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def commits(self) -> list[tuple[int, list[str]]]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
        except AnalysisException:
            return []
        return sorted((int(r["version"]), list(r["batches"] or [])) for r in rows)

    def applied_batches(self) -> set[str]:
        return {b for _, bs in self.commits() for b in bs}

    def version(self) -> int:
        c = self.commits()
        return c[-1][0] if c else 0

    def current(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, batches: list[str]) -> int:
        v = self.version() + 1
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.root}/v={v}")
        line = self.spark.createDataFrame([(v, list(batches))], COMMIT_SCHEMA)
        line.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return v


def latest_by_key(rows: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest); other columns follow it."""
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order])
