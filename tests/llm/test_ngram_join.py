"""Near-duplicate components against a comparison of all pairs."""

import random
import tracemalloc

import pyarrow as pa

from inkwell.llm import ngram_join


def expected_components(docs):
    sets = {}
    for doc_id, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low = min(label[a], label[b])
                    changed |= label[a] != label[b]
                    label[a] = label[b] = low
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TREE_ROWS", 16)
    draw = random.Random(5)
    word = lambda: draw.choice("ABCdefgh") + str(draw.randrange(300))
    passage = [word() for _ in range(60)]
    docs = [(900, None), (901, ""), (902, " \t "), (903, "one two"), (904, "One  TWO"), (905, "É two"), (906, "é two"), (907, "à la\u0085 là\u00a0b"), (908, "à la\u0085\nlà\u00a0b")]
    for n in range(60):
        base = [word() for _ in range(draw.choice([6, 20, 150]))]
        docs.append((n, " ".join(base + passage * (n % 3 == 0))))
        for copy in range(n % 4):
            for _ in range(draw.randrange(1 + len(base) // 15)):
                base[draw.randrange(len(base))] = word()
            docs.append((100 + 10 * n + copy, " ".join(base + passage * (n % 3 == 0))))
    found = ngram_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_components(docs)
    assert len(found) == len(docs)


def test_repeated_and_missing_ids(spark):
    long = " ".join(map(str, range(50)))
    rows = [(1, "a b c d e f", 0), (1, long, 0), (2, long, 0), (2, long, 0), (None, long, 0)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node int"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (1, 1), (1, 1), (2, 1), (2, 1)]


def test_long_texts_on_both_sides_of_the_limit(table):
    """Sets of 20,000 shingles fill the bitmaps, so only whole sets can tell 75 % from just less."""
    words = [f"w{i}" for i in range(30_000)]
    text = lambda start: " ".join(words[start : start + 20_004])
    docs = table([(1, text(142)), (2, text(3_000)), (3, text(5_857))], "doc_id long, text string")
    rows = sorted(ngram_join.near_duplicates(docs).collect())
    assert [tuple(row) for row in rows] == [(1, 20_000, 1), (2, 20_000, 2), (3, 20_000, 2)]


def test_memory_does_not_follow_the_size_of_a_batch():
    text = " ".join(str(n) for n in range(400))
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(8_000)), "text": [f"{n} {text}" for n in range(8_000)]})
    tracemalloc.start()
    signed = sum(batch.num_rows for batch in ngram_join.signed_texts(iter([rows])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed == 8_000 and most < 4 * rows.nbytes


def test_similar_texts_meet_in_few_trees(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [(n, " ".join([*words[:190], f"own{n}", *words[190:]])) for n in range(3)]
    trees = ngram_join._trees(ngram_join.signatures(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    held = {}
    for row in trees:
        held.setdefault(row["tree"], set()).add(row["node"])
    assert held and len({frozenset(nodes) for nodes in held.values()}) == len(held)
