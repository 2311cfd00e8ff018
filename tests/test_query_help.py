"""Completions, collocations and snippets against their definitions, on made-up rows."""

import math
import random
import re
from collections import Counter

import brute
import pytest

from inkwell.operators import collocations, completion, snippets


def test_completions_equal_a_sorted_list_per_beginning(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("aé 中B", k=draw.randrange(7))) for _ in range(400)] + [None, " ", "a" * 30 + "x", "a" * 30 + "y", "a  b\t"]
    counts = Counter(re.sub(r"\s+", " ", text).strip().lower() for text in texts if text is not None)
    counts.pop("", None)
    expected = []
    for typed in {query[:n] for query in counts for n in range(1, min(len(query), 20) + 1)}:
        fitting = sorted((-n, query.encode(), query) for query, n in counts.items() if query.startswith(typed))
        expected += [(typed, rank, query, -n) for rank, (n, _, query) in enumerate(fitting[:3], 1)]
    asked = spark.createDataFrame([(text,) for text in texts], "query_text string")
    assert sorted(map(tuple, completion.complete_queries(asked, k=3).collect())) == sorted(expected)


def test_collocations_equal_the_formula(spark):
    draw = random.Random(6)
    words = ["harbor", "lantern", "stone", "hill", "river", "the", "Éclair"]
    texts = [" ".join(draw.choices(words, [9, 5, 3, 3, 2, 4, 1], k=draw.randrange(30))) for _ in range(60)]
    texts += [None, "", "harbor", "velorin tamask velorin tamask", "orbit orbit orbit"]
    pairs = Counter()
    for text in texts:
        terms = brute.terms(text)
        pairs.update(zip(terms, terms[1:], strict=False))
    n, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), together in pairs.items():
        first[a] += together
        second[b] += together
    rows = []
    for (a, b), o in pairs.items():
        f, s = first[a], second[b]
        if o * n > f * s:
            cells = [(o, f, s), (f - o, f, n - s), (s - o, n - f, s), (n - f - s + o, n - f, n - s)]
            rows.append((-round(2 * sum(x * math.log(x * n / (r * c)) for x, r, c in cells if x), 3), a, b, o))
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    found = collocations.collocations(docs, k=12).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [
        (rank, a, b, o, pytest.approx(-strength, abs=1e-9)) for rank, (strength, a, b, o) in enumerate(sorted(rows)[:12], 1)
    ]


def passage(text, terms):
    words = re.findall(r"[^ \t\n\r]+", text)
    held = [set(brute.terms(word)) & terms for word in words]
    best = None
    for at, own in enumerate(held):
        covered = len(set().union(*held[max(0, at - 15) : at + 16]))
        if own and (best is None or covered > best[1]):
            best = " ".join(words[max(0, at - 15) : at + 16]), covered
    return best


def test_snippets_equal_a_search_through_all_passages(spark):
    draw = random.Random(8)
    words = ["harbor", "Lantern-stone,", "éclair", "the", "hill's", "--", "́", "of"] + ["filler"] * 40
    gap = lambda: draw.choice([" ", "\n", " \t ", " "])
    docs = [(str(n), draw.choice([None, "T"]), "".join(draw.choice(words) + gap() for _ in range(draw.choice([3, 30, 200])))) for n in range(80)]
    queries = ["harbor stone eclair", "STONE harbor, éclair", "hill", "filler hill", "unheard", "the", None] * 2
    asked = [(n, query, draw.choice([None, 0, 1, 12])) for n, query in enumerate(queries)]
    weights = brute.postings([(doc_id, text) for doc_id, _, text in docs])
    expected = []
    for n, query, k in asked:
        terms = set(brute.terms(query))
        scores = Counter()
        for (term, doc_id), (_, _, weight) in weights.items():
            if term in terms:
                scores[doc_id] += weight
        ranked = sorted((-round(score, 6), doc_id) for doc_id, score in scores.items())[: 10 if k is None else k]
        for rank, (score, doc_id) in enumerate(ranked, 1):
            _, title, text = docs[int(doc_id)]
            expected.append((n, rank, doc_id, title, pytest.approx(-score, abs=1e-9), *passage(text, terms)))
    found = snippets.search_snippets(
        spark.createDataFrame(docs, "doc_id string, title string, text string"),
        spark.createDataFrame([(t, d, w[2]) for (t, d), w in weights.items()], "term string, doc_id string, tfidf double"),
        spark.createDataFrame(asked, "request_id long, query_text string, top_k int"),
    ).orderBy("request_id", "rank")
    assert [tuple(row) for row in found.collect()] == expected and len(expected) > 30
