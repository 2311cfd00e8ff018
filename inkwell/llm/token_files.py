"""Token ids of whole documents in ORC files, in document order, and their index.

ORC keeps integers run-length encoded in stripes with an index every few
thousand rows.  Statistics and Bloom filters on ``doc_id`` let a reader skip
stripes and row groups that cannot hold a document, and stripes can be read in
parallel.

Null and empty texts hold only the end id.  Rows that repeat a doc_id are
written once each, in the order of their texts.  Null doc_ids come first.  An
empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm import batches, tokens

FILE_SCHEMA = "doc_id long, part int, start_in_part long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ORC files under ``path``.

    Each file holds one range of doc_ids in ascending order; ``part`` numbers
    the ranges and ``start_in_part`` counts the ids before a document in its range.
    """

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = tokens.encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches.pieces(rows, "text"):
            ids, starts = encoder.encode(batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(batch.num_rows, part), pa.int32()),
                    pa.array(before + starts[:-1], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32))),
                ],
                names=["doc_id", "part", "start_in_part", "ids"],
            )
            before += int(starts[-1])

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "4096")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, part, start_in_part and ids."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Where each document starts in the whole stream of ids, its length and checksum.

    Only the number of ids per range is summed over ranges, of which there are
    as many as there were writing tasks.
    """

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy().astype("<u4", copy=False).view(np.uint8))
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("doc_id", "part", "start_in_part")),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"],
            )

    measured = batches.saved(
        files.mapInArrow(
            measure, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long"
        ),
        "token-index",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = measured.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    ranges = ranges.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"))
    return measured.join(ranges, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )
