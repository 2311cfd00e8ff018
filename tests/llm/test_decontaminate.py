"""Benchmark items in documents, against a plain comparison of all windows."""

import random
import re

from inkwell.llm import decontaminate


def shingles(words):
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_finds_what_all_windows_hold(spark):
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice("abcdefghijklmnopqrst") * 2 + str(draw.randrange(40)) for _ in range(n))
    items = [(n, prose(draw.randrange(12, 40))) for n in range(12)] + [(90, "too few words"), (91, None)]
    docs = []
    for n in range(60):
        passage = items[n % 12][1].split()
        if n % 3 == 0:
            passage[draw.randrange(len(passage))] = "changed"
        if n % 3 == 1:
            passage = passage[: len(passage) * 2 // 3]
        docs.append((n, f"{prose(30)}. ({' '.join(passage).upper()}) {prose(draw.randrange(50))}", "x"))
    docs += [(100, items[3][1], "whole"), (100, items[3][1], "whole"), (101, None, ""), (102, "", ""), (None, items[4][1], "")]
    expected = set()
    words = lambda text: re.findall(r"\w+", (text or "").lower())
    for doc_id, text, _ in docs:
        for item_id, item in items:
            size, wanted = len(words(item)), shingles(words(item))
            for k in range(-size, len(words(text))):
                held = shingles(words(text)[max(0, k) : max(0, k + size)])
                if wanted and held and len(held & wanted) / len(held | wanted) >= 0.75:
                    expected.add((doc_id, item_id))
    found = decontaminate.leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected and len(found) == len(expected)
    assert len(expected) > 15


def test_finds_near_copies_of_items_that_repeat_or_share_a_passage(spark):
    draw = random.Random(5)
    prose = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    repeated, shared = prose(50), prose(25)
    items = [(n, " ".join(repeated)) for n in range(3)] + [(n, " ".join(shared + prose(25))) for n in range(10, 30)]
    changed = lambda words, at: " ".join(prose(20) + words[:at] + ["changed"] + words[at + 1 :] + prose(20))
    docs = [(0, changed(repeated, 25))]
    # A change in the item's own part, and one in the part that all share.
    docs += [(n, changed(items[n - 7][1].split(), 12 if n % 2 else 37)) for n in range(10, 30)]
    found = decontaminate.leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(0, 0), (0, 1), (0, 2)] + [(n, n) for n in range(10, 30)]


def test_fingerprints_follow_the_majority_of_shingles(spark):
    draw = random.Random(5)
    held = [(draw.getrandbits(64) - 2**63, draw.randrange(1, 17)) for _ in range(20)]
    rows = spark.createDataFrame([(1, *one) for one in held], "item_id long, shingle long, weight long")
    found = decontaminate._fingerprints(rows, ["item_id"])

    def majority(weigh):
        most = sum(weigh(w) for _, w in held)
        bits = sum(1 << b for b in range(64) if 2 * sum(weigh(w) for s, w in held if s >> b & 1) > most)
        return bits - 2**64 if bits >= 2**63 else bits

    row = found.first()
    assert (row["total"], row["n"]) == (sum(w for _, w in held), 20)
    assert (row["fingerprint"], row["plain_fingerprint"]) == (majority(lambda w: w), majority(lambda w: 1))
    # A column for each bit takes too much memory to compile.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sum(") < 8
