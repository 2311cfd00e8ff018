"""Exact top-k inner products between integer vectors, in three phases.

Vectors are packed into blocks, and each block of queries meets each block of
candidates once, so no row of single pairs is formed.

1. Each query gathers its best scores from a few blocks of candidates.  The
   k-th best of those can only be too low, which makes it a safe cutoff.
2. Every block of candidates gets the cutoffs and returns those of its own k
   best entries that reach them.  These are enough to hold each query's k best.
3. The entries of a query are merged and ranked exactly, ties going to the
   smaller id.

Vectors that are null or hold null or non-finite components take no part, nor
do rows without an id.  Vectors of different lengths are never compared.  A
query is not compared with rows of its own id.  Fewer than k candidates give
fewer rows, and an empty table none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm import batches

#: Vectors in a block of candidates and of queries; bounds a task's score matrix.
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 4_096, 1_024
#: Blocks of candidates that set the cutoffs.
FIRST_BLOCKS = 16
LEAST = np.iinfo(np.int64).min + 1
TAKES_PART = "id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"


def _blocks(rows: DataFrame, per_block: int, prefix: str) -> DataFrame:
    """Pack rows of (id, vector) into blocks; all vectors of a block have one length."""
    rows = rows.filter(TAKES_PART).withColumn("width", F.size("vector"))
    sizes = rows.groupBy("width").agg(
        F.ceil(F.count("*") / per_block).cast("long").alias(f"{prefix}_blocks")
    )

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        return pd.DataFrame(
            {
                "width": [group["width"].iat[0]],
                f"{prefix}_blocks": [group[f"{prefix}_blocks"].iat[0]],
                f"{prefix}_block": [group["block"].iat[0]],
                f"{prefix}_ids": [group["id"].to_numpy(np.int64).tobytes()],
                f"{prefix}_rows": [np.stack(group["vector"].to_numpy()).astype(np.int64).tobytes()],
            }
        )

    packed = (
        rows.join(sizes, "width")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col(f"{prefix}_blocks")))
        .groupBy("width", "block")
        .applyInPandas(
            pack,
            f"width int, {prefix}_blocks long, {prefix}_block long, {prefix}_ids binary, {prefix}_rows binary",
        )
    )
    return batches.saved(packed, f"{prefix}-blocks")


def _best(row: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, and each query's best candidates of the block: ids and scores, best first."""
    queries, others = (np.frombuffer(row[name], np.int64) for name in ("query_ids", "vec_ids"))
    left = np.frombuffer(row["query_rows"], np.int64).reshape(len(queries), -1)
    right = np.frombuffer(row["vec_rows"], np.int64).reshape(len(others), -1)
    most = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    scores = (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    own, k = queries[:, None] == others, min(k, len(others))
    if most < 2**50:
        # Candidates stand in order of id, so one number holds the score and the tie rule.
        keys = scores * len(others) + np.arange(len(others))[::-1]
        keys[own] = LEAST
        places = np.argpartition(-keys, k - 1, axis=1)[:, :k]
        places = np.take_along_axis(places, np.argsort(-np.take_along_axis(keys, places, 1), 1), 1)
    else:
        places = np.argsort(np.where(own, np.inf, -scores.astype(float)), axis=1, kind="stable")[:, :k]
    found = np.take_along_axis(np.where(own, LEAST, scores), places, 1)
    return queries, others[places], found


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best rows of ``vectors``.

    Both inputs have ``id`` (long) and ``vector`` (array of long).
    """
    asked = _blocks(queries, QUERIES_PER_BLOCK, "query")
    held = _blocks(vectors, CANDIDATES_PER_BLOCK, "vec")
    widths = held.select("width", "vec_blocks").distinct()

    def meet(asked: DataFrame, last: str) -> DataFrame:
        """Each block of queries beside each of the first ``last`` blocks of candidates."""
        spread = asked.join(widths, "width").withColumn(
            "vec_block", F.explode(F.expr(f"sequence(0L, {last} - 1)"))
        )
        return spread.drop("vec_blocks").join(held.drop("vec_blocks"), ["width", "vec_block"])

    def first_scores(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for row in batch.to_dict("records"):
                _, _, scores = _best(row, k)
                padded = np.pad(scores, ((0, 0), (0, k - scores.shape[1])), constant_values=LEAST)
                yield pd.DataFrame(
                    {"width": [row["width"]], "query_block": [row["query_block"]], "scores": [padded.tobytes()]}
                )

    def cutoffs(group: pd.DataFrame) -> pd.DataFrame:
        lists = np.hstack([np.frombuffer(x, np.int64).reshape(-1, k) for x in group["scores"]])
        return group.head(1)[["width", "query_block"]].assign(
            cutoffs=[np.sort(lists, axis=1)[:, -k].tobytes()]
        )

    def entries(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for row in batch.to_dict("records"):
                ids, others, scores = _best(row, k)
                least = np.frombuffer(row["cutoffs"], np.int64)[:, None]
                a, b = np.nonzero((scores >= least) & (scores > LEAST))
                yield pd.DataFrame({"query_id": ids[a], "vec_id": others[a, b], "score": scores[a, b]})

    safe = (
        meet(asked, f"least(vec_blocks, {FIRST_BLOCKS}L)")
        .mapInPandas(first_scores, "width int, query_block long, scores binary")
        .groupBy("width", "query_block")
        .applyInPandas(cutoffs, "width int, query_block long, cutoffs binary")
    )
    sufficient = meet(asked.join(safe, ["width", "query_block"]), "vec_blocks").mapInPandas(
        entries, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        sufficient.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
