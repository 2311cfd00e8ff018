import math

import pytest
from pyspark.sql import functions as F

from inkwell.operators import index as ix
from inkwell.plans import indexing
from inkwell.plans.indexing import write_index
from inkwell.sources import index_store as store
from inkwell.sources.corpus import canonical_documents

import brute

# Made-up rows for the tests: repeated ids, an empty document, accents,
# stopwords only, a null id and a null text.
ROWS = [
    ("a", "t1", "machine learning machine"),
    ("a", "t1b", "machine deep thing vision"),
    ("b", "t2", "machine learning"),
    ("c", "t3", "the of"),
    ("d", None, "Café deep DEEP naïve vision, learning."),
    ("e", "", "zebra quartz zebra"),
    (None, "t6", "orphan words here"),
    ("f", "t7", None),
]


def docs_of(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "id string, title string, text string")
    return canonical_documents(df)


def as_dict(df):
    return {(r["term"], r["doc_id"]): (r["tf"], r["idf"], r["tfidf"]) for r in df.collect()}


def expected(rows, min_df, ratio):
    kept = [(i, t) for i, _ti, t in rows if i is not None and t is not None]
    return brute.postings(kept, min_df, ratio)


def assert_close(got, exp):
    assert got.keys() == exp.keys()
    for k in exp:
        for g, e in zip(got[k], exp[k]):
            assert math.isclose(g, e, rel_tol=1e-12), (k, got[k], exp[k])


@pytest.mark.parametrize("min_df,ratio", [(1, 1.0), (1, 0.8), (2, 0.8), (1, 0.3), (3, 0.5)])
def test_postings_equal_brute_force(spark, min_df, ratio):
    good = docs_of(spark).filter(F.col("doc_id").isNotNull())
    build = ix.build_index(good, min_df, ratio)
    try:
        assert build.total_docs == 6
        assert_close(as_dict(build.postings), expected(ROWS, min_df, ratio))
    finally:
        build.release()


def test_repeated_id_tf_is_summed(spark):
    good = docs_of(spark).filter(F.col("doc_id").isNotNull())
    build = ix.build_index(good, 1, 1.0)
    try:
        p = as_dict(build.postings)
        assert math.isclose(p[("machine", "a")][0], 2 / 3 + 1 / 4)
        assert math.isclose(p[("learning", "a")][0], 1 / 3)
        assert not [k for k in p if k[1] == "c"]
        buckets = {r["bucket"] == r["term"][0] for r in build.postings.collect()}
        assert buckets == {True}
    finally:
        build.release()


def test_band_above_everything_gives_empty_index_with_schema(spark):
    good = docs_of(spark, [("x", "t", "solo words")]).filter(F.col("doc_id").isNotNull())
    build = ix.build_index(good, 1, 0.8)
    try:
        assert build.postings.count() == 0
        assert build.postings.columns == ix.POSTINGS_COLUMNS
    finally:
        build.release()


def test_no_documents_fails(spark):
    empty = docs_of(spark, [("x", "t", None)]).filter(F.col("doc_id").isNotNull())
    with pytest.raises(ValueError):
        ix.build_index(empty)


def test_written_index_layout_and_save_mode(spark, tmp_path):
    root = str(tmp_path / "idx")
    write_index(spark, docs_of(spark), root, 1, 0.8)
    stats = store.read_stats(spark, root)
    assert stats["total_docs"] == 6 and stats["min_df"] == 1 and stats["max_df_ratio"] == 0.8
    assert_close(as_dict(store.read_postings(spark, root)), expected(ROWS, 1, 0.8))
    rejected = spark.read.parquet(f"{root}/rejected").collect()
    assert [r["title"] for r in rejected] == ["t6"]
    meta = sorted(((r["doc_id"], r["title"]) for r in store.read_metadata(spark, root).collect()), key=repr)
    assert meta == sorted([("a", "t1"), ("a", "t1b"), ("b", "t2"), ("c", "t3"), ("d", None), ("e", "")], key=repr)
    with pytest.raises(FileExistsError):
        write_index(spark, docs_of(spark), root, 1, 0.8)
    write_index(spark, docs_of(spark), root, 2, 0.8, mode="overwrite")
    assert_close(as_dict(store.read_postings(spark, root)), expected(ROWS, 2, 0.8))
    assert store.read_stats(spark, root)["min_df"] == 2
    sizes = store.index_size(spark, root).collect()
    assert {r["bucket"] for r in sizes} == {r["bucket"] for r in store.read_postings(spark, root).collect()}


def test_json_layout_round_trip(spark, tmp_path):
    root = str(tmp_path / "jidx")
    write_index(spark, docs_of(spark), root, 1, 0.8, json_layout=True)
    assert_close(as_dict(store.read_postings(spark, root, json_layout=True)), expected(ROWS, 1, 0.8))
    meta = store.read_metadata(spark, root, json_layout=True)
    assert meta.columns == ["doc_id", "title"] and meta.count() == 6


def test_build_plan_has_no_python(spark):
    good = docs_of(spark).filter(F.col("doc_id").isNotNull())
    build = ix.build_index(good, 1, 0.8)
    try:
        plan = build.postings._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    finally:
        build.release()


def test_large_inputs_are_spread_by_their_size(spark, tmp_path):
    folder = str(tmp_path / "docs")
    spark.range(20_000).selectExpr("cast(id as string) as doc_id", "sha2(cast(id as string), 256) as text").coalesce(1).write.parquet(folder)
    docs = spark.read.parquet(folder)
    assert ix.spread(docs).rdd.getNumPartitions() == 8
    assert ix.spread(docs, split_bytes=50_000).rdd.getNumPartitions() > 20
    # A wanted number of splits is the least number: they don't grow with the corpus.
    assert ix.spread(docs, 3).rdd.getNumPartitions() == 3
    assert ix.spread(docs, 3, split_bytes=50_000).rdd.getNumPartitions() > 20


def test_first_documents_are_sorted_without_all_texts(spark):
    rows = [(None, "t", "none"), *((f"{n:03}", "t", f"text {n}") for n in range(200)), ("004", "s", "again")]
    docs = spark.createDataFrame(rows, "doc_id string, title string, text string").repartition(8)
    first = indexing.max_docs_documents(docs, 6)
    assert [(r["doc_id"], r["title"]) for r in first.collect()] == [
        (None, "t"), ("000", "t"), ("001", "t"), ("002", "t"), ("003", "t"), ("004", "s")]
    # Only rows up to the last id wanted take part in the sort of whole documents.
    assert "<= 004" in first._jdf.queryExecution().optimizedPlan().toString()
