"""Phrase search, spelling suggestions, link rank and title positions on written-out rows."""

import random

import pytest
from pyspark.sql import functions as F

from inkwell.operators import index as ix
from inkwell.operators import links, phrase, spelling, title_quality

PAGES = [
    (1, "One", "Velorin tamask, velorin tamask velorin"),
    (2, None, "tamask velorin"),
    (3, "Three", "velorin the tamask"),  # a stopword does not separate terms
    (4, "Four", None),
    (5, "Five", "orbit orbit orbit"),
]


@pytest.fixture(scope="module")
def search(spark):
    pages = spark.createDataFrame(PAGES, "doc_id long, title string, text string")
    positions = ix.term_positions(pages, "doc_id", "text")
    # Made-up weights: documents 1 and 3 score alike, and 5 has no posting.
    weights = [("velorin", 1, 0.25), ("tamask", 1, 0.5), ("velorin", 2, 1.0), ("velorin", 3, 0.5), ("tamask", 3, 0.25)]
    postings = spark.createDataFrame(weights, "term string, doc_id long, tfidf double")

    def run(*requests):
        asked = spark.createDataFrame(list(requests), "request_id long, query_text string, top_k int")
        found = phrase.search_phrases(positions, postings, pages.select("doc_id", "title"), asked)
        return sorted(tuple(row) for row in found.collect())

    return run


def test_terms_must_stand_side_by_side_in_order(search):
    assert search((7, "VELORIN  tamask", None)) == [(7, 1, 1, "One", 0.75, 2), (7, 2, 3, "Three", 0.75, 1)]
    assert search((7, "tamask velorin", None)) == [(7, 1, 2, None, 1.0, 1), (7, 2, 1, "One", 0.75, 2)]


def test_repeated_terms_and_overlaps(search):
    assert search((1, "orbit orbit", 10), (2, "orbit", 10), (3, "orbit orbit orbit orbit", 10)) == [
        (1, 1, 5, "Five", 0.0, 2),
        (2, 1, 5, "Five", 0.0, 3),
    ]


def test_requests_without_results(search):
    assert search((1, None, 5), (2, "the and", 5), (3, "velorin", 0), (4, "velorin unheard", 5), (5, "velorin", -1)) == []
    assert [row[:3] for row in search((1, "velorin", 1), (2, "Velorin", 2))] == [(1, 1, 2), (2, 1, 2), (2, 2, 3)]


def test_phrases_of_frequent_words_bring_up_only_their_matches(spark):
    draw = random.Random(8)
    words = ["velorin", "tamask", "orbit"]
    texts = {doc: draw.choices(words, [6, 5, 1], k=300) for doc in range(20)}
    asked = {n: draw.choices(words, [6, 5, 1], k=n % 7 + 1) for n in range(60)}
    asked |= {60: texts[3][40:90], 61: texts[3][-6:], 62: texts[3][-6:] + ["orbit"]}
    matches = {
        (n, doc): sum(text[at:at + len(terms)] == terms for at in range(len(text)))
        for n, terms in asked.items() for doc, text in texts.items()
    }
    positions = spark.createDataFrame(
        [(doc, at, term) for doc, text in texts.items() for at, term in enumerate(text)], "doc_id long, pos int, term string"
    )
    phrases = spark.createDataFrame(list(asked.items()), "phrase_id long, terms array<string>")
    found = phrase.phrase_occurrences(positions, phrases).collect()
    assert sorted(map(tuple, found)) == sorted((*key, n) for key, n in matches.items() if n)
    starts = phrase.phrase_starts(positions, phrases).filter("length <= 4").count()
    assert starts == sum(n for (asking, _), n in matches.items() if len(asked[asking]) <= 4)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_suggestions_match_a_comparison_with_all_terms(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abc") for _ in range(draw.choice([3, 4, 5, 9, 14, 18])))
    known = {word(): draw.randrange(1, 4) for _ in range(300)}
    asked = {word() for _ in range(80)} - set(known)
    for base in list(known)[:60]:  # words with edits far behind the beginning as well
        letters = list(base)
        for _ in range(draw.randrange(1, 4)):
            at = draw.randrange(len(letters))
            letters[at : at + draw.randrange(2)] = draw.choice(["", "a", "b"])
        asked.add("".join(letters))
    asked = sorted(w for w in asked - set(known) if w)
    expected = []
    for term in asked:
        best = min((distance(term, w), -df, w) for w, df in known.items())
        expected.append((term, 1, best[2], best[0], -best[1]) if best[0] <= 2 else (term, 1, None, None, None))
    unknown = spark.createDataFrame([(w, 1) for w in asked], "term string, requests long")
    found = spelling.suggest_terms(unknown, spark.createDataFrame(list(known.items()), "term string, df long"))
    assert sorted(tuple(row) for row in found.collect()) == expected
    assert any(row[3] is None for row in expected) and any(row[3] == 2 for row in expected)


def test_link_rank_matches_the_walk_itself(spark):
    draw = random.Random(9)
    names = [f"Page {n}" if n % 7 else None for n in range(40)]
    names[5] = "Page 4"  # links to a repeated name lead to the smaller id
    content = lambda n: None if n == 3 else " ".join(f"see [[Page {draw.choice([1, 2, draw.randrange(45)])}]]" for _ in range(n % 4)) + " [[]] [[a]b]]"
    pages = [(n, name, content(n)) for n, name in enumerate(names)]
    first = {}
    for n, name, _ in pages:
        first.setdefault(name, n)
    out = {
        n: {first[t] for t in (part.split("]]")[0] for part in (text or "").split("[[")[1:]) if t in first} - {n}
        for n, _, text in pages
    }
    score = dict.fromkeys(out, 1 / len(pages))
    for _ in range(300):
        lost = sum(score[n] for n in out if not out[n])
        base = 0.15 / len(pages) + 0.85 * lost / len(pages)
        score = {p: base + 0.85 * sum(score[q] / len(out[q]) for q in out if p in out[q]) for p in out}
    found = links.link_rank(spark.createDataFrame(pages, "page_id long, name string, content string")).collect()
    assert len(found) == len(pages)
    for row in found:
        assert row.links_out == len(out[row.page_id])
        assert row.links_in == sum(row.page_id in targets for targets in out.values())
        assert abs(row.score / score[row.page_id] - 1) < 1e-4
    assert abs(sum(row.score for row in found) - 1) < 1e-9


def test_title_positions(spark):
    weights = [("harbor", "1", 0.5), ("harbor", "2", 0.5), ("lantern", "2", 0.25), ("harbor", "3", 0.1), ("stone", "9", 1.0)]
    postings = spark.createDataFrame(weights, "term string, doc_id string, tfidf double")
    titles = [("1", "Harbor lantern"), ("2", "LANTERN, harbor"), ("3", "harbor"), ("4", "harbor"), ("5", "the"), ("6", None), ("7", "unheard")]
    found = title_quality.own_positions(postings, spark.createDataFrame(titles, "doc_id string, query string"))
    rows = sorted(tuple(row) for row in found.collect())
    assert rows == [("1", 2, 3), ("2", 1, 3), ("3", 3, 3), ("4", None, 3), ("7", None, 0)]
    summary = title_quality.quality_summary(found).first()
    assert tuple(summary) == pytest.approx((5, 0.2, 0.6, (1 / 2 + 1 + 1 / 3) / 5))
    assert found.filter(F.col("doc_id") == "5").count() == 0
