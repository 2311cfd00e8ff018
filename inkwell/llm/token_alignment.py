"""Align the tokens that two tokenizers make of the same texts, and count which go together.

The first tokenizer is a byte-level BPE, the second a sentence-piece BPE with
byte fallback.  Where tokens of both end at the same byte, a group ends.  Two
tokens are linked where their bytes overlap.  A pair of ids counts once for
each document that holds it linked.

Counting works like an external sort.  Every slice of documents writes its
linked pairs as compressed runs, one for each residue of the first id, sorted
by first and then by second id.  Runs are merged many at a time, through a heap
of their next blocks, until each residue has one list with the corpus-wide
count of every pair.  All pairs of a first id are neighbours there, which gives
the highest count of that id.  The runs are then read against those lists, and
the counts flow back to their documents.

No token of either kind spans a blank between two words, so the words of a text
are aligned one by one, and each distinct word once.  A first id that occurs in
most documents is no hot spot: its records stay spread over the runs, and only
one count for each pair and run is merged.

Null and empty texts, and those whose bytes a tokenizer does not give back
exactly, have no tokens.  Rows that repeat a doc_id count as separate documents.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches

#: Residues of the first id; each has a merged list of its own.  The number of
#: pairs depends on the vocabularies, not on the corpus.
RESIDUES = 16
#: Runs of one residue that a task merges, or reads against the counts.
FAN_IN = 64
#: Entries of a run that the merge looks at together.
BLOCK = 1 << 14
#: Bytes of text in a slice, and links remembered for words that occur again.
SLICE_BYTES, REMEMBERED = 6_000_000, 4_000_000
#: Bits of an id in a pair's key, which holds the residue, the first and the second id.
ID_BITS = 28
#: A blank with no white space beside it.
BETWEEN_WORDS = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")


def _printable_bytes() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, and the others are
    numbered from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Groups and links of words, remembered while a worker sees them again."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_tokenizer)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_tokenizer)
        stands_for = _printable_bytes()
        vocabulary = self._a.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self._bytes_a[number] = bytes(stands_for[c] for c in token if c in stands_for)
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(pieces)
        ]
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each word: tokens of both kinds, groups, links, and whether its bytes came back.
        self.sizes = np.zeros((0, 5), np.int64)
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _align(self, a: list[int], b: list[int], links: list[int]) -> tuple[str, int]:
        """The groups of one word as text and their number; its links are appended to ``links``."""
        groups = []
        i = j = first_a = first_b = 0
        end_a, end_b = len(self._bytes_a[a[0]]), len(self._bytes_b[b[0]])
        while True:
            links.append((a[i] % RESIDUES << 2 * ID_BITS) | (a[i] << ID_BITS) | b[j])
            ahead = end_a - end_b
            if ahead <= 0:
                i += 1
            if ahead >= 0:
                j += 1
            if not ahead:
                groups.append(",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:j])))
                if i == len(a):
                    return ";".join(groups), len(groups)
                first_a, first_b = i, j
            if ahead <= 0:
                end_a += len(self._bytes_a[a[i]])
            if ahead >= 0:
                end_b += len(self._bytes_b[b[j]])

    def _learn(self, words: list[str]) -> None:
        of_a = [x.ids for x in self._a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        of_b = self._b.encode(words, num_threads=1)
        links: list[int] = []
        sizes = []
        for word, a, b in zip(words, of_a, of_b, strict=True):
            before, text = len(links), f" {word}".encode()
            right = text == b"".join(map(self._bytes_a.__getitem__, a)) == b"".join(map(self._bytes_b.__getitem__, b))
            written, n = self._align(a, b, links) if right else ("", 0)
            self._slots[word] = len(self.groups)
            self.groups.append(written)
            sizes.append((len(a), len(b), n, len(links) - before, right))
        new = np.array(sizes, np.int64)
        self.sizes = np.concatenate([self.sizes, new])
        self.links = np.concatenate([self.links, np.array(links, np.int64)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(new[:, 3])])

    def slots(self, texts: list[str]) -> list[list[int]]:
        """Where the words of each text are remembered, in order."""
        if len(self.links) > REMEMBERED:
            self._forget()
        words = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        new = {word for row in words for word in row} - self._slots.keys()
        if new:
            self._learn(list(new))
        return [list(map(self._slots.__getitem__, row)) for row in words]


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    """The aligner of two tokenizer files, kept for as long as the Python worker lives."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def _packed(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values, kind), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _written_runs(links: np.ndarray, doc: np.ndarray, docs: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """The runs of one slice: residue, keys, documents per key, and each document with its number of links."""
    keys, pair = np.unique(links, return_inverse=True)
    records, times = np.unique(pair * docs + doc, return_counts=True)
    counts = np.bincount(records // docs, minlength=len(keys))
    ends = np.concatenate([[0], np.cumsum(counts)])
    cuts = np.searchsorted(keys, np.arange(RESIDUES + 1) << 2 * ID_BITS)
    for residue, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            held = slice(ends[a], ends[b])
            # Sorted keys are stored as differences, which compress better.
            yield (
                residue,
                _packed(np.diff(keys[a:b], prepend=0), np.int64),
                _packed(counts[a:b], np.int64),
                _packed(records[held] % docs, np.uint32),
                _packed(times[held], np.uint32),
            )


def aligned_slices(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Documents and runs of linked pairs, slice by slice.

    A row holds either a document, at its ``place`` in the slice, or a run.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    run_names = ["residue", "keys", "counts", "places", "times"]

    def align(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = aligner(byte_tokenizer, piece_tokenizer)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches.pieces(rows, "text", SLICE_BYTES)):
            slots = held.slots(batch.column("text").to_pylist())
            lengths = np.fromiter(map(len, slots), np.int64, len(slots))
            flat = np.fromiter((s for row in slots for s in row), np.int64, lengths.sum())
            owner = np.repeat(np.arange(len(slots)), lengths)
            wrong = np.unique(owner[held.sizes[flat, 4] == 0])
            lengths[wrong] = 0
            good = ~np.isin(owner, wrong)
            flat, owner = flat[good], owner[good]
            sums = [np.bincount(owner, held.sizes[flat, k], len(slots)).astype(np.int64) for k in range(4)]
            digests = [
                hashlib.sha256(";".join(map(held.groups.__getitem__, row)).encode()).hexdigest() if n else ""
                for row, n in zip(slots, lengths, strict=True)
            ]
            slice_id = pa.array([first + number] * len(slots), pa.int64())
            places = pa.array(np.arange(len(slots)), pa.int32())
            columns = [slice_id, places, batch.column("doc_id"), *map(pa.array, sums), pa.array(digests, pa.string())]
            blank = [pa.nulls(len(slots), pa.int32()), *[pa.nulls(len(slots), pa.binary())] * 4]
            yield pa.RecordBatch.from_arrays([*columns, *blank], names=["slice", "place", *names, *run_names])

            n = held.sizes[flat, 3]
            before = np.cumsum(n) - n
            links = held.links[np.repeat(held.ends[flat] - before, n) + np.arange(n.sum())]
            for residue, *run in _written_runs(links, np.repeat(owner, n), len(slots)):
                columns = [pa.array([first + number], pa.int64()), pa.nulls(1, pa.int32())]
                columns += [pa.nulls(1, x.type) for x in (batch.column("doc_id"), *map(pa.array, sums))]
                columns += [pa.nulls(1, pa.string()), pa.array([residue], pa.int32())]
                columns += [pa.array([data], pa.binary()) for data in run]
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "place", *names, *run_names])

    return docs.select("doc_id", "text").mapInArrow(
        align,
        f"slice long, place int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, residue int, keys binary, counts binary, places binary, times binary",
    )


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of (keys, counts), adding up the counts of equal keys.

    The heap holds the last key of each run's next block.  Up to the smallest of
    them all runs can be merged at once.
    """
    at = [0] * len(runs)
    last = lambda k: int(runs[k][0][min(at[k] + BLOCK, len(runs[k][0])) - 1])
    heap = [(last(k), k) for k in range(len(runs)) if len(runs[k][0])]
    heapq.heapify(heap)
    while heap:
        limit = heap[0][0]
        keys, counts = [], []
        for _, k in heap:
            block = runs[k][0][at[k] : at[k] + BLOCK]
            stop = at[k] + int(np.searchsorted(block, limit, side="right"))
            keys.append(runs[k][0][at[k] : stop])
            counts.append(runs[k][1][at[k] : stop])
            at[k] = stop
        while heap and heap[0][0] == limit:
            k = heapq.heappop(heap)[1]
            if at[k] < len(runs[k][0]):
                heapq.heappush(heap, (last(k), k))
        merged, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(merged), np.int64)
        np.add.at(total, place, np.concatenate(counts))
        yield merged, total


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    """One run for all runs of a group."""
    runs = [
        (np.cumsum(_unpacked(keys, np.int64)), _unpacked(counts, np.int64))
        for keys, counts in zip(rows["keys"], rows["counts"], strict=True)
    ]
    blocks = list(merge_runs(runs))
    keys, counts = (np.concatenate(parts) for parts in zip(*blocks, strict=True))
    return pd.DataFrame(
        {
            "residue": [rows["residue"].iat[0]],
            "slice": [rows["slice"].min()],
            "keys": [_packed(np.diff(keys, prepend=0), np.int64)],
            "counts": [_packed(counts, np.int64)],
        }
    )


def pair_counts(runs: DataFrame) -> DataFrame:
    """residue, keys and counts: one sorted list of all pairs for each residue."""
    runs = runs.select("residue", "slice", "keys", "counts")
    while True:
        most = runs.groupBy("residue").count().agg(F.max("count")).first()[0] or 0
        parts = -(-most // FAN_IN)
        group = F.pmod(F.xxhash64("slice"), F.lit(max(1, parts))).alias("part")
        merged = runs.groupBy("residue", group).applyInPandas(
            _merged, "residue int, slice long, keys binary, counts binary"
        )
        runs = batches.saved(merged, "pair-counts")
        if parts <= 1:
            return runs


def _returned(runs: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """For documents of some runs of one residue: links with their first id's highest count, and all counts."""
    names, parts = ["slice", "place", "n_best", "count_sum"], []
    if runs.empty:
        return pd.DataFrame(np.zeros((0, 4), np.int64), columns=names)
    keys = np.cumsum(_unpacked(counted["keys"].iat[0], np.int64))
    counts = _unpacked(counted["counts"].iat[0], np.int64)
    starts = np.flatnonzero(np.diff(keys >> ID_BITS, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(keys))))
    for run in runs.itertuples():
        pair = np.searchsorted(keys, np.cumsum(_unpacked(run.keys, np.int64)))
        pair = np.repeat(pair, _unpacked(run.counts, np.int64))
        places, times = _unpacked(run.places, np.uint32), _unpacked(run.times, np.uint32).astype(np.int64)
        best, total = np.zeros((2, int(places.max()) + 1), np.int64)
        np.add.at(best, places, times * (counts[pair] == highest[pair]))
        np.add.at(total, places, times * counts[pair])
        some = np.flatnonzero(total)
        parts.append(np.column_stack([np.full(len(some), run.slice), some, best[some], total[some]]))
    return pd.DataFrame(np.concatenate(parts), columns=names)


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Tokens, groups and links of every row of ``docs`` (doc_id, text), and how common its links are.

    ``n_best`` counts the links whose pair is in more documents than any other
    pair of its first id, ties included.  ``count_sum`` adds up the number of
    documents of all links.  ``groups_sha256`` is the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
    """
    held = batches.saved(aligned_slices(docs, byte_tokenizer, piece_tokenizer), "aligned")
    runs = held.filter("residue is not null").select("slice", "residue", "keys", "counts", "places", "times")
    counted = pair_counts(runs)
    parts = max(1, -(-runs.count() // (RESIDUES * FAN_IN)))
    runs = runs.withColumn("part", F.pmod(F.xxhash64("slice"), F.lit(parts)).cast("int"))
    counted = counted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    back = (
        runs.groupBy("residue", "part")
        .cogroup(counted.groupBy("residue", "part"))
        .applyInPandas(_returned, "slice long, place int, n_best long, count_sum long")
        .groupBy("slice", "place")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    documents = held.filter("place is not null").select(
        "slice", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"
    )
    return documents.join(back, ["slice", "place"], "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
