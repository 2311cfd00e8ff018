"""Quality scores on made-up documents: plain sentences are good, runs of symbols and repeats are not."""

import random

from inkwell.llm import quality

WORDS = "the river ran past a quiet town where people of every trade met to sell bread cloth and news".split()


def documents():
    draw = random.Random(2)
    for n in range(400):
        if n % 2:
            text = " ".join(" ".join(draw.choices(WORDS, k=draw.randint(6, 14))).capitalize() + "." for _ in range(8))
        else:
            text = " ".join(draw.choice(["$$$", "CLICK", "!!!", "http://x.y/1", "BUY NOW", "###"]) for _ in range(60))
        yield n, text, n % 2


def test_unseen_documents_are_told_apart(spark):
    rows = list(documents())
    odd = [(1000, None), (1001, ""), (1002, "a " * 100_000), (None, "The town."), (1003, "The town."), (1003, "The town.")]
    docs = spark.createDataFrame([(n, text, "own") for n, text, _ in rows] + [(*row, None) for row in odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, label) for n, _, label in rows] + [(1000, None), (5000, 1)], "doc_id long, quality int")
    found = quality.score_documents(docs.select("doc_id", "text"), labels, learn="doc_id % 5 <> 0").collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= row.score <= 1 for row in found)
    scores = {row.doc_id: row.score for row in found}
    held_out = [(scores[n] >= 0.5) == bool(label) for n, _, label in rows if n % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "The town.")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_documents(docs, labels).first().score == 0.5
    assert quality.score_documents(docs.limit(0), labels).count() == 0
