"""Where jobs put intermediate and scratch tables.

Jobs that cut lineage or need a location for tables they create write under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only in
local mode, where every executor shares the machine's disk, is a private
folder created when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to remove the shuffle files of a query as soon as it is done.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting one in local mode."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="inkwell-")
        spark.conf.set("spark.checkpoint.dir", base)
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/inkwell/{name}-{uuid.uuid4().hex[:12]}"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    What follows restarts from those files when an executor is lost, so the
    shuffle files behind them go at once.
    """
    spark = frame.sparkSession
    path = new_location(spark, name)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(frame.schema).parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total length of all files under ``path``, as its file system reports it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
