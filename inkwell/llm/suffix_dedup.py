"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

A byte goes if a string of ``length`` bytes covers it that also starts at
another place, in the same text or another.  Overlaps count.

1. Every string of that length is filed under the smallest hash of the short
   grams within it.  Equal strings share that hash, and neighbouring strings
   mostly do too, so a text becomes a few runs of strings per kilobyte.  Runs
   whose hash occurs nowhere else are done with.
2. Runs that are equal as a whole are counted.  All their strings repeat.
3. Of the others, one copy each goes to a shard with those of the same hash.
   There a suffix array, refined by doubling prefixes as Larsson and Sadakane
   do, brings equal strings together, and common prefixes of neighbours find
   them.  A hash with very many runs is spread over several shards, which are
   merged by searching each other's fingerprints of single strings.

Null and short texts lose nothing and match nothing.  Repeated rows are copies
of each other.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches

#: Bytes of the grams that are hashed, and strings in a run at most.
GRAM, RUN = 50, 512
#: Runs of one hash in a shard, and runs of all hashes in a shard.
HOT_RUNS, SHARD_RUNS = 4_096, 4_096
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
ROW = ["doc_key", "text_key"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data), BASE)
        powers[:1] = 1
        np.cumprod(powers, out=powers)
        # Bytes are mixed first, so that low bits of the sums depend on all of them.
        table = _mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers, out=self.sums[1:])
        self.back = np.full(len(data) + 1, INVERSE)
        self.back[:1] = 1
        np.cumprod(self.back, out=self.back)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        n = max(0, len(self.sums) - size)
        return _mixed((self.sums[size:] - self.sums[:n]) * self.back[:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == width else np.minimum(values[: len(values) - width + span], values[width - span :])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column in a row, and where each text starts."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of strings of each text: hash, whole (hash of all bytes), start and number of strings.

    ``folded`` tells that a run may repeat a string within itself.
    """
    window = length - GRAM + 1

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(rows, "text", 2_000_000):
            data, starts = _flat(batch.column("text"))
            if len(data) < length:
                continue
            rolling = RollingHash(data)
            grams = rolling.grams(GRAM)
            least = _least(grams, window)
            row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(least)]
            inside = np.arange(len(least)) + length <= starts[1:][row]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
            # The gram at the end of a later string of a run is only the smallest again if it repeats.
            again = np.r_[0, np.cumsum((grams[window - 1 :] == least) & ~new & inside)]
            begin = np.flatnonzero(new & inside)
            stop = np.minimum(np.r_[begin[1:], len(least)], starts[1:][row[begin]] - length + 1)
            folded = again[stop] > again[begin]
            number = -(-(stop - begin) // RUN)
            place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            of = np.repeat(np.arange(len(begin)), number)
            first = begin[of] + place * RUN
            last = np.minimum(first + RUN, stop[of])
            owner = row[begin][of]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name).take(pa.array(owner)) for name in ROW),
                    pa.array(least[first].view(np.int64)),
                    pa.array(rolling(first, last + length - 1).view(np.int64)),
                    pa.array(first - starts[owner], pa.int64()),
                    pa.array(last - first, pa.int32()),
                    pa.array(folded[of]),
                ],
                names=[*ROW, "hash", "whole", "start", "strings", "folded"],
            )

    return docs.select(*ROW, "text").mapInArrow(
        cut, "doc_key long, text_key long, hash long, whole long, start long, strings int, folded boolean"
    )


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in order of the ``depth`` bytes that follow them, or more.

    Ranks start from eight bytes.  Each round doubles the prefix they stand for
    and sorts only positions whose rank is not yet their own.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + len(data)]
    order = np.argsort(key)
    known, rank = 8, np.zeros(len(data), np.int64)

    def ranked(places: np.ndarray, at: np.ndarray, new: np.ndarray) -> None:
        """A group's rank is the place of its first member in the whole order."""
        rank[places] = np.maximum.accumulate(np.where(new, at, 0))

    ranked(order, np.arange(len(data)), np.r_[True, key[order][1:] != key[order][:-1]][: len(data)])
    while known < depth:
        ranks = rank[order]
        tied = np.zeros(len(data), bool)
        tied[1:] = ranks[1:] == ranks[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        places = order[at]
        behind = places + known
        second = np.where(behind < len(data), rank[np.minimum(behind, len(data) - 1)], -1)
        sort = np.argsort(rank[places] * (len(data) + 1) + second + 1)
        places, first, second = places[sort], rank[places][sort], second[sort]
        order[at] = places
        ranked(places, at, np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        known *= 2
    return order


def repeated_starts(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Positions where ``valid`` holds whose next ``length`` bytes also start at another such position."""
    order = suffix_order(data, length)
    order = order[valid[order]]
    left, right = order[:-1], order[1:]
    alike = np.arange(len(left))
    # Common prefixes of neighbours, eight bytes a step, as long as they agree.
    words = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(8, np.uint8)], 8)
    for step in [*range(0, length - 8, 8), length - 8]:
        alike = alike[(words[left[alike] + step] == words[right[alike] + step]).all(1)]
    found = np.zeros(len(data), bool)
    found[left[alike]] = found[right[alike]] = True
    return found


def _shard(length: int):
    """The function that searches one shard.

    It returns the stretches of starting places whose strings repeat in runs that
    are still open.  Runs of spread hashes give every string by itself, with a
    fingerprint (``mark``) for the merge and the number of its copies here.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        sizes = rows["bytes"].str.len().to_numpy(np.int64)
        strings = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), strings)
        inner = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        at = (np.cumsum(sizes) - sizes)[row] + inner
        valid = np.zeros(len(data), bool)
        valid[at] = True
        repeats = repeated_starts(data, valid, length)[at]
        spread, single = (rows[name].to_numpy(bool)[row] for name in ("spread", "single"))
        settled = repeats & single & ~spread
        opens = settled & ~(np.r_[False, settled[:-1]] & (inner > 0))
        closes = settled & ~(np.r_[settled[1:], False] & (np.r_[inner[1:], 0] > 0))
        first, last = np.flatnonzero(opens | spread), np.flatnonzero(closes | spread)
        found = rows.iloc[row[first]][[*ROW, "hash", "start", "spread", "single"]]
        mark = np.zeros(len(first), np.int64)
        if spread.any():
            to_merge = spread[first]
            places = at[first[to_merge]]
            mark[to_merge] = RollingHash(data)(places, places + length).view(np.int64)
        return found.assign(
            start=found["start"].to_numpy() + inner[first],
            strings=last - first + 1,
            mark=mark,
            copies=1 + repeats[first],
        )

    return search


def repeated_intervals(docs: DataFrame, length: int) -> DataFrame:
    """doc_key, text_key, start and stop of stretches of bytes that repeat; they may overlap.

    ``docs`` has doc_key, text_key and text.
    """
    cut = batches.saved(runs(docs, length), "runs")
    again = cut.groupBy("hash").agg(F.count("*").alias("n"), F.max("folded").alias("f")).filter("n > 1 or f")
    cut = batches.saved(cut.join(again.select("hash"), "hash"), "shared-runs")
    kinds = cut.groupBy("hash", "whole").agg(
        F.count("*").alias("copies"),
        F.max("folded").alias("folded"),
        F.min(F.struct(*ROW, "start", "strings")).alias("at"),
    )
    kinds = batches.saved(kinds, "run-kinds")
    equal = cut.join(kinds.filter("copies > 1").select("hash", "whole"), ["hash", "whole"])
    equal = equal.select(*ROW, "start", (F.col("start") + F.col("strings") + length - 1).alias("stop"))

    # Hashes that still have a run to decide, with all runs that it could share a string with.
    hashes = kinds.groupBy("hash").agg(
        F.count("*").alias("kinds"), F.min("copies").alias("fewest"), F.max("folded").alias("folded")
    )
    hashes = hashes.filter("fewest = 1 and (kinds > 1 or folded)").select("hash", "kinds")
    wanted = (
        kinds.join(hashes, "hash")
        .select("hash", "whole", (F.col("copies") == 1).alias("single"), "kinds", "at.*")
        .groupBy(*ROW)
        .agg(F.collect_list(F.struct("hash", "whole", "single", "kinds", "start", "strings")).alias("wanted"))
    )
    stretch = F.expr(f"substring(cast(text as binary), cast(w.start as int) + 1, w.strings + {length - 1})")
    fetched = batches.saved(
        docs.join(wanted, ROW)
        .dropDuplicates(ROW)
        .withColumn("w", F.explode_outer("wanted"))
        .select(*ROW, "w.hash", "w.whole", "w.single", "w.kinds", "w.start", stretch.alias("bytes")),
        "stretches",
    )
    shards = max(1, fetched.count() // SHARD_RUNS)
    parts = F.ceil(F.col("kinds") / HOT_RUNS)
    found = batches.saved(
        fetched.withColumn("spread", parts > 1)
        .withColumn("shard", F.pmod(F.xxhash64("hash", F.pmod("whole", parts)), F.lit(shards)))
        .drop("whole", "kinds")
        .groupBy("shard")
        .applyInPandas(
            _shard(length),
            "doc_key long, text_key long, hash long, start long, spread boolean, single boolean,"
            " strings long, mark long, copies long",
        ),
        "repeated-strings",
    )
    spread = found.filter("spread")
    marks = spread.groupBy("hash", "mark").agg(F.sum("copies").alias("n")).filter("n > 1")
    merged = spread.filter("single").join(marks, ["hash", "mark"], "left_semi")
    columns = [*ROW, "start", (F.col("start") + F.col("strings") + length - 1).alias("stop")]
    return equal.unionByName(found.filter("not spread").select(columns)).unionByName(merged.select(columns))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, kept (binary), n_removed and n_spans of every row of ``docs`` (doc_id, text)."""
    keyed = docs.select(
        "doc_id",
        F.xxhash64("doc_id").alias("doc_key"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    found = (
        repeated_intervals(keyed, length)
        .groupBy(*ROW)
        .agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))
    )

    def keep(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(rows, "text"):
            data, starts = _flat(batch.column("text"))
            cuts = batch.column("cuts")
            ends = np.diff(np.r_[0, cuts.value_lengths().fill_null(0).to_numpy().cumsum()])
            first = np.repeat(starts[:-1], ends)
            pairs = cuts.flatten()
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, first + pairs.field("start").to_numpy(), 1)
            np.add.at(depth, first + pairs.field("stop").to_numpy(), -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept, removed, spans = [], [], []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                lost = gone[a:b]
                kept.append(data[a:b][~lost].tobytes())
                removed.append(int(lost.sum()))
                spans.append(int((lost[1:] & ~lost[:-1]).sum() + lost[:1].sum()))
            values = [np.diff(starts), removed, spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in values), pa.array(kept, pa.large_binary()).cast(pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(found, ROW, "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(keep, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
