"""Mine phrases of two and three words that occur together more often than apart.

Phrases are counted level by level.  A phrase can only be frequent if the phrases
that it begins and ends with are, so the frequent phrases of one level go to
every task as a double-array trie.  There all places of a text take a step
through the trie at once for each word.  Places that reach an accepting state,
with another one right behind them, start a candidate of the next level.  Each
partition counts its candidates, and Spark adds the counts up.

A trie holds about ``TRIE_PHRASES`` phrases.  More phrases are dealt over several
tries by their first word, each built in a task of its own.  At most
``TRIES_AT_ONCE`` of them are sent together, which bounds what is sent.  The texts
are read once for each such group.

Everything is counted per language; a missing language is ``und``.  Words are
lower-cased where they are plain Latin letters, and end at blanks and tabs.
Stops, commas, colons, semicolons, question and exclamation marks and line
breaks end a phrase.  Null and empty texts hold no words.  Repeated rows count
each time.  Words are told apart by 64-bit hashes on the way, so that only
frequent ones travel as text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm import batches

UNKNOWN = "und"
#: Characters that end a phrase.
STOPS = r"[.,;:!?\n-\r]"
#: Phrases in one trie, of about 30 bytes each, and tries that are sent together.
TRIE_PHRASES, TRIES_AT_ONCE = 250_000, 8
#: Places in a trie that are tried together.
WINDOW = 256
#: Bytes of text whose candidates are counted together.
BATCH_BYTES = 8_000_000
#: Bits by which a hash is turned before it joins another, so that their order matters.
TURN = 21


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in which their order matters."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of the parts it begins and ends with."""
    return left ^ ((right << np.uint64(TURN)) | (right >> np.uint64(64 - TURN)))


def _words(texts: pa.Array, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words with their hashes in a language, and the word at each place (-1 where a phrase ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    closed = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    apart = pc.replace_substring_regex(pc.ascii_lower(closed), STOPS, " \n ")
    flat = pc.split_pattern(pc.replace_substring(apart, "\t", " "), " ").flatten()
    coded = pc.dictionary_encode(flat.filter(pc.not_equal(flat, "")))
    words = coded.dictionary.to_pandas().to_numpy(dtype=object)
    place = coded.indices.to_numpy().astype(np.int64)
    if len(words):
        stop = pc.index(coded.dictionary, pa.scalar("\n", coded.dictionary.type)).as_py()
        place[place == stop] = -1
    hashes = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    return words, _mixed(hashes, pd.util.hash_array(np.array([lang], object))), place


def _by_language(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language, in batches of bounded size."""
    for batch in batches.pieces(rows, "text", BATCH_BYTES):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            yield lang, batch.filter(pc.equal(batch.column("lang"), lang)).column("text")


def count_words(texts: DataFrame) -> DataFrame:
    """lang, id, word and n: how often each word occurs in each language of ``texts`` (lang, text)."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, column in _by_language(rows):
            words, ids, place = _words(column, lang)
            n = np.bincount(place[place >= 0], minlength=len(words))
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(some), pa.string()),
                    pa.array(ids[some].view(np.int64)),
                    pa.array(words[some], pa.string()),
                    pa.array(n[some]),
                ],
                names=["lang", "id", "word", "n"],
            )

    return texts.mapInArrow(count, "lang string, id long, word string, n long").groupBy("lang", "id", "word").agg(
        F.sum("n").alias("n")
    )


class PhraseTrie:
    """Phrases of one length over words known by their hashes, as a double array.

    Words are numbered by how many phrases hold them, and a number is two steps
    in the trie, one for each half of its bits, so that no state has many
    children.  State 0 is the root.  Half ``c`` leads from state ``s`` to
    ``base[s] + c`` if ``check`` there says that it came from ``s``.
    """

    def __init__(self, phrases: np.ndarray):
        self.depth = phrases.shape[1]
        self.labels, place, count = np.unique(phrases, return_inverse=True, return_counts=True)
        self.rank = np.empty(len(count), np.int64)
        self.rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        self.bits = (max(1, len(count)).bit_length() + 1) // 2
        self.base, self.check = np.ones(2, np.int32), np.full(2, -1, np.int32)
        numbers, states = self.rank[place.reshape(phrases.shape)], np.zeros(len(phrases), np.int64)
        for word in numbers.T:
            for half in self._halves(word):
                states = self._grow(states, half)

    def _halves(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return numbers >> self.bits, numbers & ((1 << self.bits) - 1)

    def _grow(self, states: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Add a step from each state, and return where the steps lead."""
        edges = np.unique((states << self.bits) | steps)
        parents, children = self._halves(edges)
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(starts, len(edges)))
        self._reserve(np.count_nonzero(self.check >= 0) + len(edges) + (2 << self.bits))
        at = digits = 0
        for k in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
            own = children[starts[k] : starts[k] + sizes[k]]
            # Search on where the last state of about this size went.
            if digits != len(own).bit_length():
                at, digits = 1, len(own).bit_length()
            while True:
                self._reserve(at + WINDOW + (1 << self.bits))
                free = self.check[at : at + WINDOW + (1 << self.bits)] < 0
                fits = free[own[0] : own[0] + WINDOW] & free[own[1] : own[1] + WINDOW]
                tried = np.flatnonzero(fits)
                for some in (own[2:8], own[8:]):
                    tried = tried[free[tried[:, None] + some].all(1)] if len(some) else tried
                if len(tried):
                    break
                at += WINDOW
            self.base[parents[starts[k]]] = at + tried[0]
            self.check[at + tried[0] + own] = parents[starts[k]]
        # Only children take whatever states are left.
        only = starts[sizes == 1]
        free = np.flatnonzero(self.check[1 << self.bits :] < 0)[: len(only)] + (1 << self.bits)
        self.base[parents[only]], self.check[free] = free - children[only], parents[only]
        return self.base[states] + steps

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = size - len(self.check) + len(self.check) // 8
            self.base = np.concatenate([self.base, np.ones(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """The number of each word in this trie, or -1."""
        at = np.minimum(np.searchsorted(self.labels, ids), len(self.labels) - 1)
        return np.where(self.labels[at] == ids, self.rank[at], -1)

    def accepted(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The state that the phrase starting at each of ``starts`` ends in, or 0 if the trie lacks it."""
        states = np.zeros(len(starts), np.int32)
        for level in range(self.depth):
            word = numbers[starts + level]
            alive = (word >= 0) & ((states > 0) | (level == 0))
            for half in self._halves(np.maximum(word, 0)):
                to = np.minimum(self.base[states] + half, len(self.check) - 1)
                alive &= self.check[to] == states
                states = np.where(alive, to, 0).astype(np.int32)
        return states


def _tries(phrases: DataFrame, words: list[str], parts: int) -> DataFrame:
    """part and trie: the tries of phrases whose first words fall in each part, built in one task each."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        trie = PhraseTrie(rows[words].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "trie": [pickle.dumps(trie)]})

    dealt = phrases.select(*words, F.pmod(words[0], F.lit(parts)).cast("int").alias("part"))
    return batches.saved(dealt.groupBy("part").applyInPandas(build, "part int, trie binary"), "tries")


def _extensions(texts: DataFrame, tries: dict[int, bytes], depth: int, parts: int) -> DataFrame:
    """left, right and n: phrases one word longer than those of the tries, by the hashes of both ends."""
    sent = texts.sparkSession.sparkContext.broadcast(tries)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {part: pickle.loads(trie) for part, trie in sent.value.items()}
        for lang, column in _by_language(rows):
            words, ids, place = _words(column, lang)
            if len(place) <= depth:
                continue
            phrase = first = ids[place]
            for level in range(1, depth):
                phrase = _joined(phrase[:-1], first[level:])
            part = first[: len(phrase)].view(np.int64) % parts
            frequent = np.zeros(len(phrase), bool)
            for number, trie in held.items():
                own = np.flatnonzero(part == number)
                frequent[own] = trie.accepted(np.where(place >= 0, trie.numbers(ids)[place], -1), own) > 0
            # The end of a candidate may be frequent as well if its trie is not among these.
            end = frequent | ~np.isin(part, list(held))
            at = np.flatnonzero(frequent[:-1] & end[1:] & (place[depth:] >= 0))
            _, one, n = np.unique(_mixed(phrase[at], phrase[at + 1]), return_index=True, return_counts=True)
            columns = [phrase[at[one]].view(np.int64), phrase[at[one] + 1].view(np.int64), n]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["left", "right", "n"])

    return texts.mapInArrow(count, "left long, right long, n long")


def _frequent_extensions(texts: DataFrame, phrases: DataFrame, words: list[str], least: int) -> DataFrame:
    """id, left, right and a of phrases that extend ``phrases`` by one word and occur ``least`` times.

    ``words`` names the columns with the hashes of the phrases' words.
    """
    parts = max(1, -(-phrases.count() // TRIE_PHRASES))
    tries = _tries(phrases, words, parts)
    found = []
    for begin in range(0, parts, TRIES_AT_ONCE):
        rows = tries.filter(F.col("part").between(begin, begin + TRIES_AT_ONCE - 1)).collect()
        found.append(_extensions(texts, {row.part: bytes(row.trie) for row in rows}, len(words), parts))
    turned = F.shiftleft("right", TURN).bitwiseOR(F.shiftrightunsigned("right", 64 - TURN))
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("left", "right")
        .agg(F.sum("n").alias("a"))
        .filter(F.col("a") >= least)
        .withColumn("id", F.col("left").bitwiseXOR(turned))
    )


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down, in exact arithmetic."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def _best_cut(cuts: list[tuple[Column, Column]]) -> Column:
    """score, l and r of the cut with the lowest score, the earliest of equals."""
    return F.array_min(
        F.array(
            *(
                F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
                for k, (left, right) in enumerate(cuts)
            )
        )
    ).alias("cut")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) by how closely their words belong together.

    ``a`` counts a phrase, ``l`` and ``r`` its two sides where they are least
    bound to each other, and ``n`` all words of the language.  The score is
    a * a / (l * r) in millionths.  Phrases that occur fewer than ``least`` times
    are left out, and so are those that stand inside one longer phrase in at
    least ``absorbed`` percent of their occurrences.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = batches.saved(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.filter(F.col("n") >= least)
    of_side = lambda rows, side, **names: rows.select(F.col("id").alias(side), *(F.col(v).alias(k) for k, v in names.items()))

    pairs = batches.saved(
        _frequent_extensions(texts, frequent, ["id"], least)
        .join(of_side(frequent, "left", lang="lang", first="word", f_first="n"), "left")
        .join(of_side(frequent, "right", last="word", f_last="n"), "right")
        .withColumn("phrase", F.concat_ws(" ", "first", "last")),
        "pairs",
    )
    triples = batches.saved(
        _frequent_extensions(texts, pairs, ["left", "right"], least)
        .join(of_side(pairs, "left", lang="lang", begin="phrase", f_first="f_first", f_begin="a"), "left")
        .join(of_side(pairs, "right", last="last", f_end="a", f_last="f_last"), "right")
        .withColumn("phrase", F.concat_ws(" ", "begin", "last")),
        "triples",
    )
    longer = triples.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("longer"))
    longer = longer.groupBy("id").agg(F.max("longer").alias("longer"))
    own = pairs.join(longer, "id", "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    )
    c = F.col
    scored = own.select("lang", "phrase", "a", _best_cut([(c("f_first"), c("f_last"))])).unionByName(
        triples.select("lang", "phrase", "a", _best_cut([(c("f_first"), c("f_end")), (c("f_begin"), c("f_last"))]))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .filter(c("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
