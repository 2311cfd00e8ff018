"""Segments, merging, taking over JSON indexes, audits and published timing logs."""

import math
import os

import brute
import pytest
from pyspark.sql import functions as F

from inkwell.operators import audit, timing
from inkwell.plans.indexing import write_index
from inkwell.sources import index_store as store
from inkwell.sources import segments
from inkwell.sources.corpus import canonical_documents
from inkwell.sources.storage import stored_bytes

# Made-up articles: an id that spans two batches, one without terms, one without an id.
BATCHES = [
    [("1", "A", "quantum harbor lantern quantum"), ("2", None, "harbor stone"), ("3", "C", "the of")],
    [("1", "A2", "harbor river"), (None, "lost", "harbor"), ("4", "", "meadow")],
    [("5", "E", "harbor quantum"), ("5", "E", "harbor quantum")],
]
COLUMNS = "id string, title string, text string"


def as_map(postings):
    return {(r.term, r.doc_id): (r.tf, r.idf, r.tfidf) for r in postings.collect()}


def check(postings, rows, min_df, ratio):
    found = as_map(postings)
    expected = brute.postings([(i, t) for i, _, t in rows if i], min_df, ratio)
    assert found.keys() == expected.keys()
    assert all(math.isclose(x, y, rel_tol=1e-12) for k in found for x, y in zip(found[k], expected[k], strict=True))


def test_segments_equal_a_rebuild_after_every_batch_and_merge(spark, tmp_path):
    root, seen = str(tmp_path / "segments"), []
    for number, rows in enumerate(BATCHES):
        docs = canonical_documents(spark.createDataFrame(rows, COLUMNS))
        before = {p for p, _, _ in os.walk(root)}
        assert segments.add_batch(spark, root, docs, str(number))
        assert not segments.add_batch(spark, root, docs, str(number))
        assert before <= {p for p, _, _ in os.walk(root)}  # earlier segments stay as they are
        seen += rows
        check(segments.read_postings(spark, root, 1, 0.8), seen, 1, 0.8)
    titles = sorted(r.doc_id for r in segments.read_metadata(spark, root).collect())
    assert titles == ["1", "1", "2", "3", "4", "5", "5"]
    only = segments.read_postings(spark, root, 1, 0.8, terms=["quantum", "stone"])
    everything = as_map(segments.read_postings(spark, root, 1, 0.8))
    assert as_map(only) == {k: v for k, v in everything.items() if k[0] in ("quantum", "stone")}

    files = {r.bucket: r.files for r in segments.files_per_bucket(spark, root).collect()}
    assert segments.merge_segments(spark, root, clean_up=True)
    assert not segments.merge_segments(spark, root)
    assert len(os.listdir(f"{root}/segments")) == 1
    check(segments.read_postings(spark, root, 1, 0.8), seen, 1, 0.8)
    merged = {r.bucket: r.files for r in segments.files_per_bucket(spark, root).collect()}
    assert merged.keys() == files.keys() and all(merged[b] <= files[b] for b in files) and merged["h"] < files["h"]
    assert not segments.add_batch(spark, root, docs, "2")  # still known after the merge


def test_a_backlog_can_be_read_as_of_each_batch(spark, tmp_path):
    root = str(tmp_path / "segments")
    rows = [(*row, str(day)) for day, batch in enumerate([*BATCHES, [("6", "F", None)], BATCHES[0], BATCHES[1]]) for row in batch]
    docs = spark.createDataFrame(rows, "doc_id string, title string, text string, batch string").filter("text IS NOT NULL")
    assert segments.add_batches(spark, root, docs, ["0", "1"]) == ["0", "1"]
    assert segments.add_batches(spark, root, docs, ["0", "1", "2", "3"]) == ["2", "3"]
    assert segments.add_batches(spark, root, docs, ["4", "5"]) == ["4", "5"]
    for merged in (False, True):
        if merged:
            assert segments.merge_alike(spark, root, fan=2, clean_up=True) == 1
            assert segments.merge_alike(spark, root, fan=2) == 0
        growth = {row.batch: row for row in segments.index_growth(spark, root, 1, 0.5).collect()}
        assert list(growth) == ["0", "1", "2", "3", "4", "5"]
        for day, row in growth.items():
            seen = [r[:3] for r in rows if r[3] <= day and r[2] is not None]
            own = [(r[0], r[2]) for r in rows if r[3] == day and r[0] and r[2] is not None]
            check(segments.read_postings(spark, root, 1, 0.5, as_of=day), seen, 1, 0.5)
            kept = brute.postings([(i, t) for i, _, t in seen if i], 1, 0.5)
            assert (row.documents, row.total_docs, row.postings) == (len(own), sum(r[0] is not None for r in seen), len(kept))
            assert row.pairs == len({(term, i) for i, text in own for term in brute.terms(text)})


def test_an_unfinished_merge_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "segments")
    for number, rows in enumerate(BATCHES[:2]):
        segments.add_batch(spark, root, canonical_documents(spark.createDataFrame(rows, COLUMNS)), str(number))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(segments, "_commit", stop)
        segments.merge_segments(spark, root, clean_up=True)
    check(segments.read_postings(spark, root, 1, 1.0), BATCHES[0] + BATCHES[1], 1, 1.0)


@pytest.fixture
def index(spark, tmp_path):
    root = str(tmp_path / "index")
    rows = [row for batch in BATCHES for row in batch]
    write_index(spark, canonical_documents(spark.createDataFrame(rows, COLUMNS)), root, 1, 0.8)
    return store.open_index(spark, root)


def test_stored_bytes(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "one.json").write_text("12345")
    (tmp_path / "a" / "b" / "two").write_text("678")
    assert stored_bytes(spark, str(tmp_path / "a")) == 8


def test_audit(spark, index):
    total = index.stats["total_docs"]
    find = lambda postings, metadata, n: sorted(tuple(r) for r in audit.audit_index(postings, metadata, n).collect())
    assert find(index.postings, index.metadata, total) == []
    twice = index.postings.unionByName(index.postings.filter("doc_id = '2'"))
    damaged = twice.filter("doc_id <> '4'").withColumn("idf", F.when(F.col("term") == "river", 9.0).otherwise(F.col("idf")))
    assert find(damaged, index.metadata.filter("doc_id <> '1'"), total) == [
        ("no_document", "1", 4), ("repeated_posting", "2", 2), ("wrong_idf", "river", 1), ("wrong_total", "total_docs", 2),
    ]


def test_published_timing_logs(spark, tmp_path):
    """Made-up logs whose files differ in columns and order, with line breaks and quotes inside values."""
    (tmp_path / "a.csv").write_text('experiment,value,run_number,time_seconds,size_kb\nsize,1000,1,2.5,40\nsize,1000,2,,60\n')
    (tmp_path / "b.csv").write_text('time_seconds,value,experiment,run_number\n1.5," two, ""words""\nnext ",search,1\n3.5,"",search,2\n')
    runs = timing.read_timing_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "b.csv"))
    rows = [(r.experiment, r.value, r.run_number, r.time_seconds, r.size_kb) for r in runs.collect()]
    assert rows == [
        ("size", "1000", 1, 2.5, 40), ("size", "1000", 2, None, 60),
        ("search", ' two, "words"\nnext ', 1, 1.5, None), ("search", "", 2, 3.5, None),
    ]
    summary = {(r.experiment, r.value): r.asDict() for r in timing.timing_summary(runs).collect()}
    assert len(summary) == 3 and summary["size", "1000"]["runs"] == 2 and summary["size", "1000"]["mean_size_kb"] == 50
