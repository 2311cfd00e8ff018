"""Estimated vocabulary size of small dump files, which is exact there."""

from inkwell.plans import curation


def test_every_dump_file_has_a_row(spark, tmp_path):
    rows = [("1", "harbor stone harbor", "a"), ("2", "stone river", "a"), (None, "lantern", "b"), ("3", None, "c"), ("4", "the", "d")]
    spark.createDataFrame(rows, "id string, text string, dump_file string").write.parquet(str(tmp_path / "articles.parquet"))
    found = {r.dump_file: r.distinct_terms for r in curation.approx_distinct_terms(spark, str(tmp_path)).collect()}
    assert found == {"a": 3, "b": 0, "c": 0, "d": 0, None: 3}
