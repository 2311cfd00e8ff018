"""Search results as readers expect them: one entry per document, with the passage that covers the query best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import TOKEN_PATTERN, fold, query_terms
from inkwell.operators.scoring import best_documents

#: Runs of characters that white space separates.
WORD = r"[^ \t\n\r]+"


def word_terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, term)``: the terms in each word of a text, with the word's position from 0.

    Stopwords are still among them.  A mark before each word keeps words in
    place that folding would delete.
    """
    marked = fold(F.regexp_replace("text", f"({WORD})", ".$1"))
    words = docs.select("doc_id", F.posexplode_outer(F.regexp_extract_all(marked, F.lit(WORD), 0)).alias("at", "word"))
    found = words.select("doc_id", "at", F.explode_outer(F.regexp_extract_all("word", F.lit(TOKEN_PATTERN), 0)).alias("term"))
    return found.filter(F.col("term").isNotNull())


def best_passages(docs: DataFrame, wanted: DataFrame, reach: int = 15) -> DataFrame:
    """``(query_id, doc_id, snippet, covered)`` for pairs ``wanted(query_id, doc_id, terms)``.

    A passage is a word with one of the terms and the ``reach`` words on either
    side.  The one with the most distinct terms wins, and the earliest of several.
    Each text is cut once, however many queries found it.
    """
    hits = word_terms(docs).join(wanted.select("query_id", "doc_id", F.explode("terms").alias("term")), ["doc_id", "term"])
    # A window holds the matching words of one query in one text.
    near = Window.partitionBy("query_id", "doc_id").orderBy("at").rangeBetween(-reach, reach)
    covered = hits.select("query_id", "doc_id", "at", F.size(F.collect_set("term").over(near)).alias("covered"))
    best = (
        covered.groupBy("query_id", "doc_id")
        .agg(F.max(F.struct("covered", (-F.col("at")).alias("back"))).alias("best"))
        .select("query_id", "doc_id", "best.covered", (-F.col("best.back")).alias("at"))
        .checkpoint(eager=True)
    )
    places = best.groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    words = docs.join(places, "doc_id").select(
        "doc_id", "places", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words")
    )

    def passage(at):
        start = F.greatest(at - reach, F.lit(0))
        return F.struct(at.alias("at"), F.array_join(F.slice("words", start + 1, at + reach + 1 - start), " ").alias("snippet"))

    cut = words.select("doc_id", F.explode(F.transform("places", passage)).alias("p")).select("doc_id", "p.at", "p.snippet")
    return best.join(cut, ["doc_id", "at"]).select("query_id", "doc_id", "snippet", "covered")


def search_snippets(docs: DataFrame, postings: DataFrame, requests: DataFrame, default_k: int = 10,
                    round_digits: int = 6) -> DataFrame:
    """``(request_id, rank, doc_id, title, score, snippet, covered)``: the first ``top_k`` documents of each request.

    ``docs`` has one row per document.  A null ``top_k`` means ``default_k``;
    requests with ``top_k <= 0`` or without terms give no rows.  The score is the
    sum of tfidf over the distinct terms of the query, and equal scores are in
    order of ``doc_id``.  Queries with the same terms are answered once.
    """
    asked = requests.select(
        "request_id", F.array_sort(query_terms(F.col("query_text"))).alias("terms"),
        F.coalesce("top_k", F.lit(default_k)).alias("k"),
    ).filter((F.size("terms") > 0) & (F.col("k") > 0))
    queries = asked.groupBy("terms").agg(F.min("request_id").alias("query_id"), F.max("k").alias("k")).checkpoint(eager=True)
    ranked = best_documents(postings, queries, round_digits).select("query_id", "doc_id", "score", "rank").checkpoint(eager=True)
    shown = docs.join(ranked.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "title", "text")
    shown = shown.checkpoint(eager=True)
    passages = best_passages(shown, ranked.join(queries, "query_id").select("query_id", "doc_id", "terms"))
    found = (
        ranked.join(passages, ["query_id", "doc_id"])
        .join(shown.select("doc_id", "title"), "doc_id")
        .join(queries.select("query_id", "terms"), "query_id")
    )
    return (
        asked.join(found, "terms")
        .filter(F.col("rank") <= F.col("k"))
        .select("request_id", "rank", "doc_id", "title", "score", "snippet", "covered")
    )
