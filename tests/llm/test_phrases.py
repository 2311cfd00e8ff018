"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from inkwell.llm import phrases


def expected(docs, least, top, absorbed=50):
    out = []
    langs = {lang or "und" for lang, _ in docs}
    for lang in langs:
        f, total = Counter(), 0
        for own, text in docs:
            if (own or "und") != lang:
                continue
            lower = "".join(c.lower() if c.isascii() else c for c in text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                total += len(words)
                f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * b >= absorbed * a for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.fixture
def docs():
    draw = random.Random(3)
    words = ["alpha", "Beta", "GAMMA", "é", "É", "delta,", "x.", "y\t", "z\n", "ß", "a b", "\x00", "on!on", "  "]
    weights = [9, 9, 5, 4, 4, 3, 3, 2, 2, 1, 1, 1, 1, 1]
    text = lambda n: " ".join(draw.choices(words, weights, k=n))
    rows = [(draw.choice(["en", "de", None, "und"]), text(draw.randrange(60))) for _ in range(80)]
    return [*rows, ("en", None), ("en", ""), ("xx", "..."), ("fr", None), ("en", "alpha " * 500), rows[0], rows[0]]


@pytest.mark.parametrize("limit", [250_000, 7])
def test_matches_a_plain_count(spark, monkeypatch, docs, limit):
    """Also when the phrases are dealt over many small tries."""
    monkeypatch.setattr(phrases, "TRIE_PHRASES", limit)
    monkeypatch.setattr(phrases, "TRIES_AT_ONCE", 3)
    table = spark.createDataFrame([(*row, 0, "") for row in docs], "lang string, text string, n int, word string")
    found = sorted(tuple(row) for row in phrases.collocations(table, least=5, top=40).collect())
    assert found == expected(docs, 5, 40)
    assert len(found) > 40


def test_empty_table(spark):
    table = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(table).collect() == []
