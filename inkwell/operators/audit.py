"""Find contradictions between the tables of a stored index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.index import idf_column

#: Difference up to which two values of idf count as equal.
IDF_TOLERANCE = 1e-9


def audit_index(postings: DataFrame, metadata: DataFrame, total_docs: int) -> DataFrame:
    """``(problem, subject, affected)``: one row per damaged document, term or total; none for a sound index.

    * ``no_document``: a doc_id with postings but without metadata, and its postings;
    * ``repeated_posting``: a doc_id with postings stored more than once, and how many;
    * ``wrong_idf``: a term whose idf does not follow from its documents, and their number;
    * ``wrong_total``: ``total_docs`` is not the number of metadata rows, and the difference.
    """
    pairs = postings.groupBy("term", "doc_id").agg(
        F.count(F.lit(1)).alias("stored"), F.min("idf").alias("low"), F.max("idf").alias("high")
    ).checkpoint(eager=True)
    of_doc = pairs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(F.col("stored") > 1, 1)).alias("repeated")
    )
    known = metadata.select("doc_id").distinct()
    expected = idf_column(total_docs, F.col("df"))
    of_term = pairs.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    off = F.greatest(F.abs(F.col("low") - expected), F.abs(F.col("high") - expected)) > IDF_TOLERANCE
    rows = metadata.agg(F.count(F.lit(1)).alias("rows"))
    problems = [
        ("no_document", "doc_id", of_doc.join(known, "doc_id", "left_anti"), "pairs"),
        ("repeated_posting", "doc_id", of_doc.filter("repeated > 0"), "repeated"),
        ("wrong_idf", "term", of_term.filter(off), "df"),
        ("wrong_total", "total", rows.select(F.lit("total_docs").alias("total"), F.abs(F.col("rows") - total_docs).alias("rows"))
         .filter("rows > 0"), "rows"),
    ]
    return reduce(
        DataFrame.unionByName,
        (found.select(F.lit(problem).alias("problem"), F.col(subject).alias("subject"), F.col(n).alias("affected"))
         for problem, subject, found, n in problems),
    )
