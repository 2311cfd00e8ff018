"""Revision history against the definition, on made-up articles."""

import datetime
import random

import brute
import pytest

from inkwell.operators import revisions

SCHEMA = "id string, title string, text string, dump_file string, revised_at timestamp, loaded_at timestamp"


def day(n):
    return datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)


def feed():
    draw = random.Random(3)
    texts = [None, "", "Harbor lantern", "harbor, LANTERN!", "harbor stone", "the stone of the hill", "lantern " * 300]
    rows = []
    for n in range(900):  # a third of the rows belong to one article
        made = draw.randrange(60)
        rows.append((
            draw.choice([None, "hot", "hot", "7", " 7 ", str(draw.randrange(300))]), draw.choice([None, "", "T"]),
            draw.choice(texts), f"dump-{n}", day(made), day(made + draw.randrange(3)),
        ))
    return rows + [row[:3] + ("again",) + row[4:] for row in rows[::5]]


def expected(rows):
    by_id = {}
    for id_, title, text, _, revised, loaded in rows:
        if id_ is not None:
            by_id.setdefault(id_, set()).add((revised, loaded, text is not None, text or "", title is not None, title or ""))
    out = []
    for id_, found in by_id.items():
        before, seen, last = set(), {}, None
        found = sorted(found)
        for n, (revised, _, known, text, _, _) in enumerate(found, 1):
            text = text if known else None
            terms = set(brute.terms(text))
            back = None if text is None or (n > 1 and text == last) else seen.get(text)
            after = found[n][0] if n < len(found) else None
            out.append((id_, n, revised, after, len(terms - before), len(before - terms), back))
            before, last, seen[text] = terms, text, n
    return sorted(out, key=lambda row: row[:2])


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_history_equals_a_walk_through_each_article(spark, coalesce):
    """Without coalescing, the frequent article is spread over several ranges."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, coalesce)
    try:
        rows = feed()
        found = revisions.revision_history(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set(key, before)
    assert sorted((tuple(row) for row in found), key=lambda row: row[:2]) == expected(rows)


def test_no_articles(spark):
    assert revisions.revision_history(spark.createDataFrame([], SCHEMA)).collect() == []
