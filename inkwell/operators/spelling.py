"""Suggest known terms for unknown ones, by edit distance.

Two words are at most ``MOST_EDITS`` edits apart only if the same string is left
after deleting up to that many characters from the beginning of each.  Those
leftovers are the join key, so a word meets its likely neighbours only and never
the whole vocabulary.  Their edit distance is then computed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Characters from which leftovers are made; it bounds their number for long words, not what is found.
BEGINNING = 12


def leftovers(word: Column) -> Column:
    """What is left of a word's beginning after deleting up to ``MOST_EDITS`` characters."""

    def one_less(text: Column) -> Column:
        # Deleting the character behind the last one leaves the text as it is.
        return F.transform(
            F.sequence(F.lit(0), F.length(text)),
            lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))),
        )

    left = F.array(F.substring(word, 1, BEGINNING))
    for _ in range(MOST_EDITS):
        left = F.array_distinct(F.flatten(F.transform(left, one_less)))
    return left


def suggest_terms(unknown: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``unknown`` (term, ...) with ``suggestion``, its ``distance`` and its document frequency ``df``.

    The suggestion is the nearest term of ``vocabulary`` (term, df) within
    ``MOST_EDITS`` edits; among equals the one in more documents, then the
    alphabetically first.  Without such a term all three are null.
    """
    asked = unknown.select("term").distinct()
    near = asked.select("term", F.explode(leftovers(F.col("term"))).alias("left"))
    known = vocabulary.select(F.col("term").alias("suggestion"), "df", F.explode(leftovers(F.col("term"))).alias("left"))
    best = (
        near.join(known, "left")
        .withColumn("distance", F.levenshtein("term", "suggestion", MOST_EDITS))
        .filter(F.col("distance") >= 0)
        .groupBy("term")
        .agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best"))
    )
    return unknown.join(best, "term", "left").select(
        *unknown.columns, "best.suggestion", "best.distance", (-F.col("best.rarity")).alias("df")
    )
