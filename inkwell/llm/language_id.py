"""Predict the language of texts with naive Bayes over hashed character n-grams.

A text's words are padded with a blank on both sides and cut into runs of one
to four characters, and each run is hashed into one of ``FEATURES`` bins.  Every
partition counts the bins of its labelled texts per language, and Spark adds the
counts up.  The log-probabilities of all bins in all languages, a matrix whose
size depends on the number of languages alone, go to every task.  There each
distinct word of a batch is scored once, and texts add up the scores of their
words.

Case, digits, punctuation and white space do not count.  Null texts and texts
without a letter are of language ``und`` with score 0, and so is every text if
nothing could be learnt.  Equal scores go to the alphabetically first language.
Rows that repeat a doc_id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches

UNKNOWN = "und"
#: Bins for the hashes, a power of two, and the longest run of characters.
FEATURES, LONGEST = 1 << 16, 4
#: Added to every count, so that an unseen run does not rule a language out.
SMOOTHING = 0.5
#: Languages whose counts a task holds before it passes them on (half a megabyte each).
HELD_LANGUAGES = 100


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of all texts, the word at each place, and the text it belongs to."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    split = pc.split_pattern(plain, " ")
    flat = split.flatten()
    real = pc.not_equal(flat, "")
    coded = pc.dictionary_encode(flat.filter(real))
    return coded.dictionary, coded.indices.to_numpy(), pc.list_parent_indices(split).filter(real).to_numpy()


def _runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every run of characters in ``words``, and the word it belongs to."""
    chars = np.frombuffer(f" {' '.join(words.to_pylist())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    blank = chars == 32
    word = np.cumsum(blank) - 1
    bins, owners = [], []
    value = np.zeros(len(chars), np.uint64)
    inside = np.ones(len(chars), bool)
    for k in range(LONGEST):
        end = len(chars) - k
        value = (value[:end] ^ chars[k:]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        # A run may start or end with a blank, but holds none inside and is not a blank alone.
        if k > 1:
            inside = inside[:end] & ~blank[k - 1 : k - 1 + end]
        keep = np.flatnonzero(inside[:end] & ~blank if k == 0 else inside[:end])
        bins.append((value[keep] >> np.uint64(20)).astype(np.int64) & (FEATURES - 1))
        owners.append(word[keep])
    owner = np.concatenate(owners)
    # The blank that closes the last word opens no other.
    real = owner < len(words)
    return np.concatenate(bins)[real], owner[real]


def count_runs(docs: DataFrame) -> DataFrame:
    """lang, bin and n: how often each bin occurs in each language of ``docs`` (lang, text)."""

    def emit(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(counts[some])],
                names=["lang", "bin", "n"],
            )

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches.pieces(rows, "text"):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                words, place, _ = _words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                bins, owner = _runs(words)
                times = np.bincount(place, minlength=len(words))
                found = np.bincount(bins, weights=times[owner], minlength=FEATURES).astype(np.int64)
                held[lang] = held.get(lang, 0) + found
            if len(held) > HELD_LANGUAGES:
                yield from emit(held)
                held = {}
        yield from emit(held)

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, bin long, n long")
    return counted.groupBy("lang", "bin").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (lang, text) in order, and the log-probability of each bin in each."""
    counts = count_runs(docs.filter("lang is not null and text is not null")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((FEATURES, len(langs)), SMOOTHING)
    table[counts["bin"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(table / table.sum(0, keepdims=True))


def predict_language(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score, its probability, for every row of ``docs`` (doc_id, text).

    ``learn_from`` has lang and text; rows where either is null teach nothing.
    """
    langs, table = learn(learn_from)
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(rows, "text"):
            texts = batch.column("text")
            total = np.zeros((len(texts), len(langs)))
            words, place, row = _words(texts)
            if len(words) and langs:
                bins, owner = _runs(words)
                ones = lambda column: np.bincount(owner, weights=sent.value[bins, column], minlength=len(words))
                for column in range(len(langs)):
                    total[:, column] = np.bincount(row, weights=ones(column)[place], minlength=len(texts))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            lettered = lettered & bool(langs)
            best = total.argmax(1) if langs else np.zeros(len(texts), int)
            share = 1 / np.exp(total - total.max(1, initial=-np.inf, keepdims=True)).sum(1).clip(1)
            names = np.array([*langs, UNKNOWN], object)[np.where(lettered, best, len(langs))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(lettered, share, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")
