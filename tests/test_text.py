import pytest
from pyspark.sql import functions as F

from inkwell.functions.text import STOPWORDS, query_terms, raw_tokens, term_buckets, terms

import brute


def spark_terms(spark, texts, fn=terms):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["x"] for r in df.select("i", fn(F.col("t")).alias("x")).orderBy("i").collect()]


CASES = [
    ("Artificial Intelligence and Machine Learning", ["artificial", "intelligence", "machine", "learning"]),
    ("9abc foo_bar _x9yz", ["abc", "foo_bar", "x9yz"]),
    ("don't U.S. state-of-the-art M-137", ["don", "state", "art"]),
    ("café naïve İstanbul", ["cafe", "naive", "istanbul"]),
    ("ﬁne ＡＢＣ", []),
    ("Straße", ["stra"]),
    ("", []),
    (None, []),
    ("the and of", []),
    ("THE AND OF WITH", []),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_tokenizer_cases(spark, text, expected):
    assert spark_terms(spark, [text]) == [expected]


def test_stopword_list_is_fixed():
    assert len(STOPWORDS) == 83 and len(set(STOPWORDS)) == 83


def test_fold_matches_python_for_every_bmp_code_point(spark):
    # Each code point sits inside a fixed word, so folding, deleting and
    # separating all show in the tokens.
    cps = [cp for cp in range(0x80, 0x10000) if not 0xD800 <= cp <= 0xDFFF]
    texts = [f"ab{chr(cp)}cd x{chr(cp)}yz" for cp in cps]
    got = spark_terms(spark, texts, raw_tokens)
    bad = [(hex(cp), g, brute.raw_tokens(t)) for cp, t, g in zip(cps, texts, got) if g != brute.raw_tokens(t)]
    assert not bad, bad[:10]


def test_query_terms_keep_first_occurrence_order(spark):
    df = spark.createDataFrame([("Beta alpha BETA gamma alpha",)], "q string")
    row = df.select(query_terms(F.col("q")).alias("t"), term_buckets(query_terms(F.col("q"))).alias("b")).first()
    assert row["t"] == ["beta", "alpha", "gamma"]
    assert row["b"] == ["a", "b", "g"]
