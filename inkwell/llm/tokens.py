"""Encode batches of whole texts with a word-level BPE tokenizer file.

The tokenizers this module serves take lower case, drop white space and never
form a token across it, nor across the step from a letter to a punctuation
mark.  A text's ids are therefore the ids of its words in a row.  Each distinct
word is encoded once and remembered, which is several times faster than
encoding every text from start to end and gives the same ids.  Texts for which
that reasoning could fail (control characters that only some libraries take
for white space, letters whose lower case or composition depends on the library,
special-token strings, the separator used here) are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A private-use character set between words while they are encoded together.
SEPARATOR = "\ue000"
UNSAFE = (
    r"[\x1c-\x1f\x{e000}\x{0130}\x{03a3}"
    r"\x{105c0}-\x{105ff}\x{11900}-\x{1195f}\x{11380}-\x{113ff}\x{16100}-\x{1613f}\x{16d40}-\x{16d7f}]|<\|"
)
#: Words remembered per Python worker; past this the memory starts afresh.
CACHED_WORDS = 500_000


class WordEncoder:
    """Ids of texts, by way of the ids of their words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._mark = self._whole([SEPARATOR])[0]
        self._forget()

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many to a string, and append their ids to the memory."""
        found: list[np.ndarray] = []
        chunks = [words[at : at + 50] for at in range(0, len(words), 50)]
        joined = self._whole([f" {SEPARATOR} ".join([*chunk, ""]) for chunk in chunks])
        for chunk, ids in zip(chunks, joined, strict=True):
            hit = np.ones(max(0, len(ids) - len(self._mark) + 1), bool)
            for k, value in enumerate(self._mark):
                hit &= ids[k : k + len(hit)] == value
            stops = np.flatnonzero(hit)
            if len(stops) == len(chunk):
                starts = [0, *(stops[:-1] + len(self._mark))]
                found += [ids[a:b] for a, b in zip(starts, stops, strict=True)]
            else:
                found += self._whole(chunk)
        first = len(self._slots)
        self._slots.update(zip(words, range(first, first + len(words)), strict=True))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self._ids = np.concatenate([self._ids, *found])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and where each text starts.

        The second array has one entry more than there are texts; a null text
        counts as empty and has only ``end_id``.
        """
        if len(self._slots) > CACHED_WORDS:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        unsafe = pc.match_substring_regex(texts, UNSAFE)
        plain = pc.if_else(unsafe, "", texts)
        # The tokenizers compose first, which turns some letters into a letter and a mark.
        composed = pc.utf8_lower(pc.utf8_normalize(plain, "NFC"))
        apart = pc.replace_substring_regex(composed, r"([\pL\pN])([.,!&$%#*|])", r"\1 \2")
        words = pc.utf8_split_whitespace(apart)
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self._slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))
        slots = slots[coded.indices.to_numpy()] if distinct else slots
        begins, lengths = self._ends[slots], self._ends[slots + 1] - self._ends[slots]
        before = np.concatenate([[0], np.cumsum(lengths)])
        flat = self._ids[np.repeat(begins - before[:-1], lengths) + np.arange(before[-1])]
        offsets = words.offsets.to_numpy()
        cuts = before[offsets - offsets[0]]
        closing = np.array([end_id], np.uint32)
        parts = [x for a, b in zip(cuts[:-1], cuts[1:], strict=True) for x in (flat[a:b], closing)]
        for k in np.flatnonzero(unsafe.to_numpy(zero_copy_only=False)):
            parts[2 * k] = self._whole([texts[k].as_py()])[0]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.concatenate([[0], np.cumsum(sizes)])[::2]
        return np.concatenate([flat[:0], *parts]), starts


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for as long as the Python worker lives."""
    return WordEncoder(path)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
