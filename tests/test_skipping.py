"""Search over blocks of postings against the definition, on made-up documents."""

import random

import brute
import pytest

from inkwell.operators import index as ix

WORDS = [f"word{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
QUERIES = [
    (1, "worda" + "a", 3), (2, "WORDAA", 3), (3, "wordaa wordbb", None), (4, "wordbb wordaa wordbb", 10),
    (5, "the of", 5), (6, None, 5), (7, "wordaa", 0), (8, "wordaa", -1), (9, "unheard", 5), (10, "wordhh unheard", 1000),
    (11, " ".join(WORDS), 4), (12, "wordcc worddd wordee", 1),
]


@pytest.fixture(scope="module")
def postings():
    draw = random.Random(4)
    docs = [(str(n), " ".join(draw.choices(WORDS, range(64, 0, -1), k=draw.choice([3, 10, 40, 200])))) for n in range(400)]
    docs += [(f"copy{n}", "wordaa wordbb wordcc worddd") for n in range(60)]  # equal scores in many blocks
    return {key: weights[2] for key, weights in brute.postings(docs).items()}


def expected(postings, query, k):
    terms = sorted(set(brute.terms(query)))
    scores = {}
    for term in terms:
        for (t, doc_id), weight in postings.items():
            if t == term:
                scores[doc_id] = scores.get(doc_id, 0.0) + weight
    ranked = sorted((-round(score, 6), doc_id) for doc_id, score in scores.items())
    return [(rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(ranked[:k])]


def test_keywords(spark):
    rows = [("b", "1", 0.5), ("a", "1", 0.5), ("c", "1", 0.9), ("a", "2", 0.1)]
    found = ix.top_terms(spark.createDataFrame(rows, "term string, doc_id string, tfidf double"), 2)
    assert sorted(map(tuple, found.collect())) == [("1", 1, "c", 0.9), ("1", 2, "a", 0.5), ("2", 1, "a", 0.1)]
