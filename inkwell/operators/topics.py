"""Topical structure of the corpus with Spark ML: k-means clusters and LDA topics.

Both models work on term-count vectors with a fixed number of features.  Every
term counts: it is hashed to one of the features, and terms that meet there are
counted together.  So every centroid and topic is bounded by a parameter and
not by the corpus.  Documents are rows with at least one term; the vectors stay
sparse throughout and every step (counting, weighting, fitting, assignment) is a
distributed Spark job.

For k-means the counts are weighted by the idf of their features,
``ln((N + 1) / (df + 1)) + 1``, and scaled to unit length, so the squared
Euclidean distance the algorithm minimises is a monotone function of the
cosine of the TF-IDF vectors (the 1/length of tf cancels in the scaling).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, LDA
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import terms

DEFAULT_FEATURES = 1 << 18


def term_count_vectors(docs: DataFrame, features: int = DEFAULT_FEATURES) -> DataFrame:
    """``(doc_id, terms, counts)`` for documents ``(doc_id, text)`` with terms."""
    tokens = docs.select("doc_id", terms(F.col("text")).alias("terms")).filter(F.size("terms") > 0)
    return HashingTF(inputCol="terms", outputCol="counts", numFeatures=int(features)).transform(tokens)


def kmeans_clusters(docs: DataFrame, k: int = 8, features: int = DEFAULT_FEATURES, seed: int = 7,
                    max_iter: int = 30) -> DataFrame:
    """``(doc_id, cluster)``: each document's nearest of ``k`` centroids of unit TF-IDF vectors."""
    # Both models pass over the vectors many times, and tokenizing costs more than they do.
    counts = term_count_vectors(docs, features).select("doc_id", "counts").checkpoint(eager=True)
    weights = DenseVector(IDF(inputCol="counts", outputCol="idf").fit(counts).idf.toArray() + 1.0)
    weighted = ElementwiseProduct(scalingVec=weights, inputCol="counts", outputCol="tfidf").transform(counts)
    unit = Normalizer(inputCol="tfidf", outputCol="features", p=2.0).transform(weighted).select("doc_id", "features")
    model = KMeans(k=int(k), seed=int(seed), maxIter=int(max_iter), featuresCol="features",
                   predictionCol="cluster").fit(unit)
    return model.transform(unit).select("doc_id", F.col("cluster").cast("int"))


def _feature_terms(vectors: DataFrame, features: int) -> DataFrame:
    """``(feature, term)``: the most frequent of the terms that are hashed to each feature."""
    each = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    hashed = HashingTF(inputCol="terms", outputCol="v", numFeatures=int(features)).transform(
        each.withColumn("terms", F.array("term"))
    )
    # The only index of a vector with one entry, read from its JSON form.
    feature = F.get_json_object(F.to_json(F.struct("v")), "$.v.indices[0]").cast("int")
    return hashed.groupBy(feature.alias("feature")).agg(F.max_by("term", F.struct("n", "term")).alias("term"))


def lda_topics(docs: DataFrame, k: int = 10, features: int = DEFAULT_FEATURES, seed: int = 7,
               max_iter: int = 20, top_terms: int = 10) -> tuple[DataFrame, DataFrame]:
    """Fit LDA (online variational Bayes) on term counts.

    Returns ``(mixtures, topics)``: ``(doc_id, topic, mixture)`` with the
    document's topic distribution (sums to 1) and its most likely topic, and
    ``(topic, terms, weights)`` with each topic's ``top_terms`` terms.  A feature
    that several terms share is named by the most frequent one.
    """
    vectors = term_count_vectors(docs, features)
    counts = vectors.select("doc_id", "counts").checkpoint(eager=True)
    model = LDA(k=int(k), seed=int(seed), maxIter=int(max_iter), optimizer="online",
                featuresCol="counts", topicDistributionCol="dist").fit(counts)
    mix = vector_to_array("dist")
    top = (F.array_position(mix, F.array_max(mix)) - 1).cast("int")
    mixtures = model.transform(counts).select("doc_id", top.alias("topic"), mix.alias("mixture"))
    described = model.describeTopics(int(top_terms))
    exploded = described.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("p", "z"))
    topics = (
        _feature_terms(vectors, features)
        .join(F.broadcast(exploded), F.col("z.termIndices") == F.col("feature"))
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list(F.struct("p", "term", F.col("z.termWeights").alias("w")))).alias("s"))
        .select(F.col("topic").cast("int"), F.col("s.term").alias("terms"), F.col("s.w").alias("weights"))
    )
    return mixtures, topics
