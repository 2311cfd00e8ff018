"""Language prediction: held-out accuracy, the model against a plain one, and odd rows."""

import math
import random

import pytest

from inkwell.llm import language_id, queries

SAMPLES = {
    "en": "the and of that with which have this from they would there their what about when your said people could",
    "de": "der und die nicht dass eine werden schon zwischen durch über können müssen wurde nach gegen straße",
    "fr": "le et les que dans pour avec être cette mais nous vous leur sont après même où déjà très fait",
}


@pytest.fixture
def labelled(spark):
    draw = random.Random(1)
    rows = [(lang, " ".join(draw.choices(words.split(), k=30))) for lang, words in SAMPLES.items() for _ in range(30)]
    return spark.createDataFrame([*rows, (None, "the the the"), ("en", None), ("en", "")], "lang string, text string")


def test_held_out_documents(spark, sf001):
    """Documents that nothing was learnt from get their own language."""
    found = queries.predicted_languages(spark, sf001).filter("held_out")
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(documents, "doc_id").filter("lang is not null").collect()
    assert len(rows) > 100
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_odd_texts(spark, labelled):
    texts = [(1, "which people would"), (1, "Nicht ÜBER die Straße!"), (None, "déjà très"), (4, None), (5, ""), (6, "12 \n ... 🤷"), (7, "́"), (8, "日本語"), (9, "mais " * 50_000)]
    docs = spark.createDataFrame([(*row, "zz") for row in texts], "doc_id long, text string, lang string")
    rows = language_id.predict_language(docs, labelled).collect()
    assert [row.lang_pred for row in rows[:7]] == ["en", "de", "fr", "und", "und", "und", "und"]
    assert rows[7].lang_pred in SAMPLES and rows[8].lang_pred == "fr"
    assert all(0 <= row.score <= 1 for row in rows) and [row.score for row in rows[3:7]] == [0, 0, 0, 0]


def test_nothing_to_learn_from(spark, labelled):
    docs = spark.createDataFrame([("a", "some text")], "doc_id string, text string")
    assert [tuple(r) for r in language_id.predict_language(docs, labelled.limit(0)).collect()] == [("a", "und", 0.0)]
    assert language_id.predict_language(docs.limit(0), labelled).collect() == []


def test_counts_are_those_of_all_runs(spark):
    """Each word, padded with blanks, gives its runs of one to four characters."""
    runs = lambda word: [f" {word} "[i : i + k] for k in range(1, 5) for i in range(len(word) + 3 - k) if f" {word} "[i : i + k].strip()]
    rows = [("en", "Ab, abc! ab"), ("en", "é"), ("de", "ab")]
    counted = language_id.count_runs(spark.createDataFrame(rows, "lang string, text string"))
    n = {lang: sum(r.n for r in counted.collect() if r.lang == lang) for lang in ("en", "de")}
    assert n == {"en": 2 * len(runs("ab")) + len(runs("abc")) + len(runs("é")), "de": len(runs("ab"))}
    assert math.isclose(n["de"], 2 + 3 + 2 + 1)
