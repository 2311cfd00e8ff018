"""Nearest vectors against all scores computed in plain Python."""

import random

import pytest

from inkwell.llm import topk

SCHEMA = "id long, vector array<long>, score string"


def expected(queries, rows, k):
    found = []
    for query, left, _ in queries:
        if query is None or not left or None in left:
            continue
        scores = [
            (-sum(a * b for a, b in zip(left, right, strict=True)), n)
            for n, right, _ in rows
            if n not in (None, query) and right and None not in right and len(right) == len(left)
        ]
        found += [(query, rank + 1, n, -score) for rank, (score, n) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize(("most", "per_block"), [(2, 4096), (2, 7), (1 << 20, 7), (1 << 27, 7)])
def test_scores_ties_and_odd_rows(spark, monkeypatch, most, per_block):
    monkeypatch.setattr(topk, "CANDIDATES_PER_BLOCK", per_block)
    monkeypatch.setattr(topk, "FIRST_BLOCKS", 2)
    draw = random.Random(most)
    rows = [(n, [draw.randint(-most, most) for _ in range(4)], "x") for n in range(60)]
    rows += [(100, [1, 2], "x"), (101, [3, -1], "x"), (102, None, "x"), (103, [], "x"), (104, [1, None, 2, 3], "x"), (None, [1, 1, 1, 1], "x")]
    rows += [(n, rows[0][1], None) for n in range(110, 120)]  # copies of one vector
    queries = [row for row in rows if row[0] is None or row[0] % 5 == 0 or row[0] > 99]
    found = topk.top_inner_products(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA), 9)
    assert sorted(map(tuple, found.collect())) == expected(queries, rows, 9)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1, 2], "x")], SCHEMA)
    assert topk.top_inner_products(none, one, 3).count() == topk.top_inner_products(one, none, 3).count() == 0
