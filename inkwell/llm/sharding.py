"""Deal documents into shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a hash ring.  A key belongs to the shard of
the next point clockwise, unless that shard is full: then it continues
clockwise to the next shard with room.  No shard holds more than its bound, and
a new shard or a grown corpus moves few keys.

The ring is divided into a fixed number of small arcs.  Spark sums the bytes of
each arc, the walk over the ring places whole arcs, and documents follow their
arc.  So the part that must know all loads sees a table of fixed size, however
many documents there are.

Null texts count as empty.  Rows without a doc_id are spread by their text, so
that they do not gather in one arc.  Rows that repeat a doc_id share its arc and
shard.  An empty table gives an empty result.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Arcs of the ring, and points that each shard owns on it.
ARCS, POINTS = 65_536, 128
#: A shard's bound over the mean load.
HEADROOM = 1.001


def _ring(spark, shards: int) -> list[tuple[int, int]]:
    """Points of the ring in clockwise order: the arc each lies in, and its shard.

    A point's place depends on its shard and its number within the shard only,
    so the points of other shards stay where they are when one is added.
    """
    shard, number = F.floor(F.col("id") / POINTS), F.col("id") % POINTS
    points = spark.range(shards * POINTS).select(
        F.pmod(F.xxhash64(F.lit("point"), shard, number), F.lit(ARCS)).alias("arc"), shard.alias("shard")
    )
    return sorted((row.arc, row.shard) for row in points.collect())


def place_arcs(loads: dict[int, int], ring: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each loaded arc.

    Arcs with much load choose first, by powers of two, so that small ones fill
    what room is left.  An arc that fits nowhere goes to the emptiest shard.
    """
    bound = HEADROOM * sum(loads.values()) / shards
    held, placed = [0] * shards, {}
    for arc in sorted(loads, key=lambda arc: (-loads[arc].bit_length(), arc)):
        load, first = loads[arc], bisect.bisect_left(ring, (arc, -1))
        clockwise = (ring[(first + k) % len(ring)][1] for k in range(len(ring)))
        shard = next((s for s in clockwise if held[s] + load <= bound), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (held[s], s))
        held[shard] += load
        placed[arc] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number from 0 within the shard.

    ``docs`` needs doc_id, size (bytes that the row counts for) and text_crc32.
    """
    spark = docs.sparkSession
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("doc_id"))
    rows = docs.withColumn("arc", F.pmod(key, F.lit(ARCS)))
    sums = rows.groupBy("arc").agg(F.sum("size").alias("load"), F.count("*").alias("n")).collect()
    placed = place_arcs({row.arc: row.load for row in sums}, _ring(spark, shards), shards)
    before, plan = [0] * shards, []
    for row in sorted(sums):
        shard = placed[row.arc]
        plan.append((row.arc, shard, before[shard]))
        before[shard] += row.n
    # At most ARCS rows, whatever the number of documents.
    arcs = F.broadcast(spark.createDataFrame(plan, "arc long, shard int, first_slot long"))
    within = Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(arcs, "arc")
        .withColumn("slot", F.col("first_slot") + F.col("place"))
        .drop("arc", "place", "first_slot")
    )
