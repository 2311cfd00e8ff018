"""Topics of documents that the tests make up."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from inkwell.operators import topics


def test_every_term_counts_however_many_there_are(spark):
    common = spark.range(140_000).groupBy((F.col("id") % 70).alias("doc_id")).agg(
        F.concat_ws(" ", F.collect_list(F.concat(F.lit("common"), F.col("id") % 70_000))).alias("text")
    )
    rare = spark.createDataFrame([(100, "velorin tamask"), (101, "ostrava quimby ostrava")], "doc_id long, text string")
    counts = topics.term_count_vectors(common.union(rare)).filter("doc_id >= 100")
    total = F.aggregate(vector_to_array("counts"), F.lit(0.0), lambda a, x: a + x)
    assert sorted(map(tuple, counts.select("doc_id", total).collect())) == [(100, 2.0), (101, 3.0)]


def test_clusters_follow_the_terms(spark):
    texts = ["velorin tamask velorin", "ostrava quimby ostrava"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cluster = {row.doc_id: row.cluster for row in topics.kmeans_clusters(docs, k=2).collect()}
    assert len(cluster) == 20 and cluster[0] != cluster[1]
    assert all(cluster[n] == cluster[n % 2] for n in cluster)


def test_topics_are_named_by_terms(spark):
    texts = ["velorin tamask velorin", "ostrava quimby ostrava"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    mixtures, described = topics.lda_topics(docs, k=2, features=1 << 12, max_iter=5, top_terms=2)
    assert mixtures.count() == 20
    rows = described.collect()
    assert len(rows) == 2 and {t for row in rows for t in row.terms} <= {"velorin", "tamask", "ostrava", "quimby"}
