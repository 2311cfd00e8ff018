"""Removal of repeated passages against a count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from inkwell.llm import suffix_dedup


def expected(texts, length):
    data = [(text or "").encode() for text in texts]
    count = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if count[d[k : k + length]] > 1:
                gone[k : k + length] = True
        out.append((len(d), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])))
    return out


@pytest.mark.parametrize("hot", [8192, 2])
def test_removes_what_a_count_of_strings_finds(spark, monkeypatch, hot):
    monkeypatch.setattr(suffix_dedup, "HOT_RUNS", hot)
    monkeypatch.setattr(suffix_dedup, "SHARD_RUNS", 20)
    draw = random.Random(hot)
    prose = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [prose(n) for n in (150, 199, 200, 230, 900)]
    texts = [None, "", "x" * 199, "y" * 200, "y" * 199, "z" * 1500, "ab" * 400 + "q", prose(5000)]
    for n in range(40):
        texts.append(prose(draw.randrange(400)) + passages[n % 5] + prose(draw.randrange(400)) + passages[n % 3])
    texts += [texts[9], texts[9], texts[10][:-1] + "!"]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id int, text string, kept string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert [found[n] for n in range(len(texts))] == expected(texts, 200)
