"""Shards of documents: equal loads, gapless slots, and few moves when a shard is added."""

from pyspark.sql import functions as F

from inkwell.llm import sharding


def test_a_new_shard_moves_few_rows(spark):
    docs = spark.range(200_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 997 + 16).alias("size"), F.col("id").alias("text_crc32")
    )
    before, after = (
        sharding.shard_documents(docs, shards).select("doc_id", "size", F.col("shard").alias(f"of_{shards}"), "slot")
        for shards in (40, 41)
    )
    both = before.drop("slot").join(after.drop("size", "slot"), "doc_id")
    moved, rows = both.select(F.avg((F.col("of_40") != F.col("of_41")).cast("int")), F.count("*")).first()
    assert rows == 200_000 and moved < 0.1
    for frame, shards in ((before, 40), (after, 41)):
        loads = frame.groupBy(f"of_{shards}").agg(F.sum("size").alias("load"), F.count("*").alias("n"), F.max("slot").alias("last")).collect()
        mean = sum(row.load for row in loads) / shards
        assert len(loads) == shards and max(row.load for row in loads) <= 1.002 * mean
        assert all(row.last == row.n - 1 for row in loads)
