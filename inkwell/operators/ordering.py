"""Order a whole table without a window over all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_places(df: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, a number that rises from row to row when sorted by ``order`` (nulls first).

    Rows are sorted in ranges, one per task, and numbers are left out between
    ranges.  The result is a checkpoint, so a repeated task can't renumber rows.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranges.withColumn("place", F.monotonically_increasing_id()).checkpoint(eager=True)


def sorted_range(place: Column) -> Column:
    """The range that a place lies in.  Ranges are numbered in order."""
    return F.shiftright(place, 33)
