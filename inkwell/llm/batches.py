"""Small helpers shared by the operators that hand whole texts to Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from inkwell.sources import storage

saved = storage.saved


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 12_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes of text in each.

    A single text is never cut, so one longer than ``most`` comes alone.
    """
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_binary())
        ends = np.cumsum(np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset :][: len(sizes) + 1]))
        at = 0
        while at < batch.num_rows:
            start = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, start + most, side="right")))
            yield batch.slice(at, to - at)
            at = to
