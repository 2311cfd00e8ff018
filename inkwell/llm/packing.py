"""Pack documents into as few token sequences of a fixed length as possible.

Documents are tokenized, closed by an end token and, where longer than a
sequence, cut into pieces.  Pieces are dealt at random into partitions of
bounded size and packed there by best-fit decreasing.  Dual-feasible functions
give a lower bound on the number of sequences each partition needs.  A
partition that meets its bound is certified and final.  The others exchange
their unfilled sequences, packed anew with those of other partitions, as long
as that saves sequences.

Null and empty texts are documents of one end token.  Repeated rows are packed
once per row.  An empty table gives an empty result.  Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches, tokens

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces that one partition packs; bounds a task's memory and time.
PIECES_PER_PARTITION = 8_192
#: Rounds in which partitions above their bound exchange unfilled sequences.
EXCHANGES = 2


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, in document order."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        for batch in batches.pieces(rows, "text"):
            ids, starts = encoder.encode(batch.column("text"), end_id)
            counts = -(-np.diff(starts) // length)
            piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = np.repeat(starts[:-1], counts) + piece * length
            stop = np.minimum(begin + length, np.repeat(starts[1:], counts))
            data = memoryview(ids.astype("<u4").view(np.uint8))
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin, stop, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                    pa.array(piece, pa.int32()),
                    pa.array(piece * length, pa.int64()),
                    pa.array(stop - begin, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins that items of these sizes need.

    The largest of the bounds that two families of dual-feasible functions
    give: one rounds items near the capacity up to it and drops as small ones,
    the other rounds sizes down to multiples of a k-th of the capacity.
    """
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * size)
    small = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - small]
    weight = large * capacity + total[capacity - small] - total[small - 1]
    bounds = [-(-int(weight.max()) // capacity)]
    for k in range(1, 101):
        whole, rest = np.divmod((k + 1) * size, capacity)
        scaled = np.where(rest == 0, k * size, whole * capacity)
        bounds.append(-(-int((count * scaled).sum()) // (k * capacity)))
    return int(max(bounds))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the bin and the offset of each item, and the number of bins."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms: some open bin has r tokens left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        bins[item], offsets[item] = at, capacity - room
        if left := room - size:
            waiting[left].append(at)
            rooms |= 1 << left
    return bins, offsets, used


def _pack(capacity: int, exchange: int, last: bool):
    """The function that packs one partition in a given exchange."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sizes = rows["length"].to_numpy(np.int64)
        bins, offsets, used = best_fit(sizes, capacity)
        if not exchange or used < rows["sequence_id"].nunique():
            base = (exchange << 56) + (int(rows["part"].iat[0]) << 24)
            rows["sequence_id"], rows["offset"] = base + bins, offsets
        held = rows.groupby("sequence_id")["length"].transform("sum")
        certified = rows["sequence_id"].nunique() == fewest_bins(sizes, capacity)
        rows["open"] = (held < capacity) & (not certified) & (not last)
        return rows

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0
) -> DataFrame:
    """One row per piece: its document, place in the document, sequence and offset there.

    ``docs`` has doc_id and text.  Sequence ids are unique but not consecutive.
    """
    schema = f"{PIECE_SCHEMA}, part long, sequence_id long, offset long, open boolean"
    open_rows = (
        batches.saved(token_pieces(docs, tokenizer, length, end_id), "pieces")
        .withColumn("part", F.lit(0).cast("long"))
        .withColumn("sequence_id", F.xxhash64("doc_id", "piece"))
        .withColumns({"offset": F.lit(0).cast("long"), "open": F.lit(True)})
    )
    closed = None
    for exchange in range(EXCHANGES + 1):
        parts = -(-open_rows.count() // PIECES_PER_PARTITION)
        if exchange and not parts:
            break
        # All pieces of a sequence move together, so that its old packing stays possible.
        dealt = F.pmod(F.xxhash64("sequence_id", F.lit(exchange)), F.lit(max(1, parts)))
        packed = batches.saved(
            open_rows.withColumn("part", dealt)
            .groupBy("part")
            .applyInPandas(_pack(length, exchange, exchange == EXCHANGES), schema),
            "packed",
        )
        done = packed.filter(~F.col("open"))
        closed = done if closed is None else closed.unionByName(done)
        open_rows = packed.filter("open")
    return closed.drop("part", "open")
