"""Phrase search: documents that hold the terms of a query next to each other, in order.

A frequent word stands at very many places, and so many phrases hold it that
looking up single words would bring up far more places than there are matches.
Every place is therefore looked up by the run of up to :data:`HEAD` terms that
begins there.  For phrases of that length this is the answer, and the few places
where a longer phrase can begin are compared with the whole of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import terms

#: Terms of a phrase that are looked up at once.
HEAD = 4
# Up to this many phrases are broadcast to the documents.
BROADCAST_PHRASES = 1_000_000


def phrase_starts(positions: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase_id, doc_id, start, length)``: where the first :data:`HEAD` terms of a phrase stand, or all of a shorter one."""
    asked = phrases.select(
        "phrase_id", F.size("terms").alias("length"), F.array_join(F.slice("terms", 1, HEAD), " ").alias("head")
    )
    if phrases.count() <= BROADCAST_PHRASES:
        asked = F.broadcast(asked)
    in_order = Window.partitionBy("doc_id").orderBy("pos")
    following = positions.select("doc_id", "pos", *(F.lead("term", n).over(in_order).alias(f"t{n}") for n in range(HEAD)))
    # A run that would pass the end of its document is null and matches nothing.
    runs = [F.col("t0")]
    for n in range(1, HEAD):
        runs.append(F.concat(runs[-1], F.lit(" "), F.col(f"t{n}")))
    heads = following.select("doc_id", F.col("pos").alias("start"), F.explode(F.array(*runs)).alias("head"))
    return heads.join(asked, "head").select("phrase_id", "doc_id", "start", "length")


def phrase_occurrences(positions: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase_id, doc_id, occurrences)`` of every document that holds a phrase.

    ``positions`` has one row ``(doc_id, pos, term)`` per term of a document,
    ``phrases`` the columns ``phrase_id`` and ``terms``.  Overlapping occurrences all count.
    """
    counted = (
        phrase_starts(positions, phrases).groupBy("phrase_id", "doc_id", "length")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.collect_list(F.when(F.col("length") > HEAD, F.col("start"))).alias("starts"))
        .checkpoint(eager=True)
    )
    short = counted.filter(F.col("length") <= HEAD).select("phrase_id", "doc_id", "occurrences")
    return short.unionByName(_long_occurrences(positions, phrases, counted.filter(F.col("length") > HEAD)))


def _long_occurrences(positions: DataFrame, phrases: DataFrame, places: DataFrame) -> DataFrame:
    """Occurrences of phrases among the ``starts`` of ``places`` (phrase_id, doc_id, length, starts)."""
    texts = (
        positions.join(places.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "term")))["term"].alias("text"))
    )
    whole = places.join(phrases.select("phrase_id", "terms"), "phrase_id").join(texts, "doc_id")
    holding = F.filter("starts", lambda start: F.slice("text", start + 1, F.col("length")) == F.col("terms"))
    found = whole.select("phrase_id", "doc_id", F.size(holding).cast("bigint").alias("occurrences"))
    return found.filter(F.col("occurrences") > 0)


def search_phrases(positions: DataFrame, postings: DataFrame, titles: DataFrame, requests: DataFrame,
                   default_k: int = 10, round_digits: int = 6) -> DataFrame:
    """The first ``top_k`` documents holding each request's query as a phrase.

    ``requests`` has ``(request_id, query_text, top_k)``; a null ``top_k`` means
    ``default_k``, and requests with ``top_k <= 0`` or without terms give no rows.
    A document's score is the sum of tfidf over the distinct terms of the query,
    ranked descending and then by document id.  ``titles`` has one row per
    document.  Requests with the same terms in the same order are answered once.
    """
    asked = requests.select(
        "request_id", terms(F.col("query_text")).alias("terms"), F.coalesce("top_k", F.lit(default_k)).alias("k")
    ).filter((F.size("terms") > 0) & (F.col("k") > 0))
    phrases = asked.groupBy("terms").agg(F.min("request_id").alias("phrase_id"), F.max("k").alias("most"))
    phrases = phrases.checkpoint(eager=True)
    most = phrases.agg(F.max("most")).first()[0] or 0
    found = phrase_occurrences(positions, phrases)
    weights = postings.select("term", "doc_id", F.col("tfidf").cast("decimal(28,18)").alias("tfidf"))
    scored = (
        found.join(phrases.select("phrase_id", "most", F.explode(F.array_distinct("terms")).alias("term")), "phrase_id")
        .join(weights, ["term", "doc_id"], "left")
        .groupBy("phrase_id", "doc_id", "occurrences", "most")
        # Decimals add up to the same sum in any order.
        .agg(F.round(F.coalesce(F.sum("tfidf"), F.lit(0)).cast("double"), round_digits).alias("score"))
    )
    order = Window.partitionBy("phrase_id").orderBy(F.desc("score"), "doc_id")
    ranked = (
        scored.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= most)
        .filter(F.col("rank") <= F.col("most"))
        .join(titles, "doc_id", "left")
        .join(phrases.select("phrase_id", "terms"), "phrase_id")
    )
    return (
        asked.join(ranked, "terms")
        .filter(F.col("rank") <= F.col("k"))
        .select("request_id", "rank", "doc_id", "title", "score", "occurrences")
    )
