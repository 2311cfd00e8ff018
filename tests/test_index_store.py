"""What a stored index holds after overwrites, updates and interrupted writes."""

import pytest

from inkwell.operators import maintenance, timing
from inkwell.plans.indexing import write_index
from inkwell.sources import corpus
from inkwell.sources import index_store as store

SCHEMA = "doc_id string, title string, text string"


@pytest.fixture
def docs(spark):
    return lambda *ids: spark.createDataFrame([(i, None, f"alpha {i}word") for i in ids], SCHEMA)


def held(spark, root):
    stats = store.read_stats(spark, root)
    ids = {row.doc_id for row in store.read_postings(spark, root).collect()}
    assert ids == {row.doc_id for row in store.read_metadata(spark, root).collect()}
    return stats["total_docs"], ids


def test_update_after_overwrite_sees_only_the_new_index(spark, docs, tmp_path):
    root = str(tmp_path / "index")
    write_index(spark, docs("a", "b"), root, max_df_ratio=1.0, keep_statistics=True)
    with pytest.raises(FileExistsError):
        write_index(spark, docs("x"), root)
    write_index(spark, docs("x"), root, max_df_ratio=1.0, mode="overwrite", keep_statistics=True)
    assert held(spark, root) == (1, {"x"})
    for _ in range(2):
        maintenance.add_documents(spark, root, docs("y"), "batch-1")
    assert held(spark, root) == (2, {"x", "y"})


def test_interrupted_write_leaves_the_old_index(spark, docs, tmp_path, monkeypatch):
    root = str(tmp_path / "index")
    write_index(spark, docs("a", "b"), root, max_df_ratio=1.0, keep_statistics=True)
    monkeypatch.setattr(store, "STATS_SCHEMA", None)  # the last step fails
    monkeypatch.setattr(store, "read_stats", lambda *_: {"generation": 1})
    with pytest.raises(Exception):
        write_index(spark, docs("x"), root, mode="overwrite")
    monkeypatch.undo()
    assert held(spark, root) == (2, {"a", "b"})


def test_timing_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "build.csv").write_text("experiment,value,run_number,time_seconds,size_kb\ncorpus_size,1000,1,2.5,100\n")
    (tmp_path / "search.csv").write_text('time_seconds,value,experiment\n,"two, words",search\n')
    rows = timing.read_timing_csv(spark, str(tmp_path / "build.csv"), str(tmp_path / "search.csv"))
    found = rows.select("experiment", "value", "run_number", "time_seconds", "size_kb").collect()
    assert [tuple(row) for row in found] == [("corpus_size", "1000", 1, 2.5, 100), ("search", "two, words", None, None, None)]


def test_roles_go_to_the_best_column():
    roles = corpus.resolve_roles(["url", "page_id", "Title", "body", "content"])
    assert roles == {"id": "page_id", "title": None, "text": "content"}
    assert corpus.resolve_roles(["a", "text"], text="a")["text"] == "a"
    with pytest.raises(ValueError):
        corpus.resolve_roles(["text"], id="missing")
