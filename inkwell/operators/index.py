"""TF-IDF inverted index as DataFrame aggregations and joins.

Definitions (all per document *row*, so repeated ids add up):

* terms of a row: :func:`inkwell.functions.text.terms` of its text;
* ``tf(t, d)`` = sum over the rows with doc_id ``d`` of
  occurrences of ``t`` in the row / number of terms of the row;
* ``N`` = number of document rows, rows without terms included;
* ``df(t)`` = number of distinct doc_ids having ``t``;
* a term is kept iff ``min_df <= df <= floor(N * max_df_ratio)``;
* ``idf = ln((N + 1) / (df + 1)) + 1``; ``tfidf = tf * idf``;
* ``bucket`` = first character of the term.

Plan: occurrences of each distinct term are counted inside each row (sorted
array run lengths, no shuffle), then one aggregation on ``(term, doc_id)``
sums the per-row fractions; its partial step combines rows of a repeated id
inside each task, so a hot id never lands whole in one task.  The same pass
emits one marker row per document row, so ``N`` needs no second scan of the
corpus.  Document frequency is a second, tiny aggregation over that result;
the kept vocabulary is broadcast to the postings only when its measured size
is below a bound, otherwise the join is a shuffle join that adaptive query
execution can split for hot terms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.text import raw_tokens, terms

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("tf", T.DoubleType()),
        T.StructField("idf", T.DoubleType()),
        T.StructField("tfidf", T.DoubleType()),
        T.StructField("bucket", T.StringType()),
    ]
)
POSTINGS_COLUMNS = [f.name for f in POSTINGS_SCHEMA.fields]

# Vocabularies up to this many kept terms are broadcast to the postings join.
BROADCAST_VOCABULARY_ROWS = 2_000_000

# Bytes of (compressed) input whose terms one task counts.
SPLIT_BYTES = 16_000_000
# Spark gives tables of unknown size, such as those made of local rows, a size beyond any real one.
UNKNOWN_BYTES = 1 << 60


def with_term_occurrences(df: DataFrame, terms_col: Column, keep: list[str], out: str = "runs") -> DataFrame:
    """Add ``out``: ``array<struct<term, occurrences>>``, each distinct term of a row with its count,
    and ``n``, the number of terms of the row.

    The sorted terms and the run ends are projected as columns of their own,
    so the lambdas that read them by position see materialized arrays.
    """
    s = F.col("_sorted")
    n = F.size(s)
    last = n - 1
    sorted_df = df.select(*keep, F.array_sort(terms_col).alias("_sorted"))
    with_ends = sorted_df.select(
        *keep,
        "_sorted",
        F.when(
            n > 0,
            F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | (F.get(s, i) != F.get(s, i + 1))),
        ).otherwise(F.array().cast("array<int>")).alias("_ends"),
    )
    ends = F.col("_ends")
    runs = F.transform(
        ends,
        lambda e, j: F.struct(
            F.get(s, e).alias("term"),
            F.when(j == 0, e + 1).otherwise(e - F.get(ends, j - 1)).cast("bigint").alias("occurrences"),
        ),
    )
    return with_ends.select(*keep, n.alias("n"), runs.alias(out))


def present(df: DataFrame, column: str) -> DataFrame:
    """Drop the null row ``explode_outer`` yields for an empty array.

    Plain ``explode`` makes Spark infer a ``size(array) > 0`` filter below
    the generator with the array expression inlined into it, so the array
    (tokenization, run lengths) would be computed twice.  ``explode_outer``
    followed by this filter computes it once.
    """
    return df.filter(F.col(column).isNotNull())



def spread(df: DataFrame, least: int | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Spread an input that arrives in fewer or larger splits than its terms need.

    Tokenizing and counting take time and memory with the size of a split, so
    input is dealt out anew, round-robin, until there is a split for each task slot (or
    ``least`` splits, if given) and for every ``split_bytes`` of its files.  Inputs that
    already have enough splits are returned unchanged (no shuffle), and so are
    results of a shuffle, whose partitions can only be counted by running it.
    """
    plan = df._jdf.queryExecution()
    shuffled = "Exchange" in plan.executedPlan().toString()
    if shuffled:
        return df.repartition(least) if least else df
    stored = int(str(plan.optimizedPlan().stats().sizeInBytes()))
    if stored >= UNKNOWN_BYTES:
        stored = 0
    splits = max(least or df.sparkSession.sparkContext.defaultParallelism, -(-stored // split_bytes))
    return df.repartition(splits) if least or df.rdd.getNumPartitions() < splits else df


def term_positions(df: DataFrame, id_col: str, text_col: str, stopwords: bool = True) -> DataFrame:
    """``(id, pos, term)``: terms (or raw tokens) of each row with 0-based positions."""
    toks = terms(F.col(text_col)) if stopwords else raw_tokens(F.col(text_col))
    out = df.select(F.col(id_col), F.posexplode_outer(toks).alias("pos", "term"))
    return present(out, "term")


def row_lengths(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_terms)``: number of terms of each row, 0 when there are none."""
    return df.select(F.col(id_col), F.size(terms(F.col(text_col))).cast("bigint").alias("n_terms"))


def row_term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, term, occurrences)`` per row, computed without a shuffle."""
    runs = with_term_occurrences(df, terms(F.col(text_col)), [id_col])
    out = present(runs.select(id_col, F.explode_outer("runs").alias("e")), "e")
    return out.select(id_col, "e.term", "e.occurrences")


def row_term_frequency(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, term, tf)`` per row: occurrences / number of terms of the row."""
    runs = with_term_occurrences(df, terms(F.col(text_col)), [id_col])
    return present(runs.select(id_col, "n", F.explode_outer("runs").alias("e")), "e").select(
        id_col, F.col("e.term").alias("term"), (F.col("e.occurrences") / F.col("n")).alias("tf")
    )


def term_statistics(docs: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(term, *group_cols, doc_id, tf, rows)`` over canonical documents.

    ``rows`` is the number of rows of the id containing the term.  One extra
    group per doc_id has ``term = null``: its ``rows`` is the number of
    document rows of that id (terms or not), from which ``N`` follows.
    ``group_cols`` split the corpus into independent indexes (e.g. language).
    """
    keys = [*group_cols, "doc_id"]
    marker = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("occurrences")))
    runs = with_term_occurrences(docs, terms(F.col("text")), keys)
    per_row = runs.select(*keys, "n", F.explode_outer(F.concat("runs", marker)).alias("e"))
    return per_row.groupBy(F.col("e.term").alias("term"), *keys).agg(
        F.sum(F.when(F.col("e.term").isNotNull(), F.col("e.occurrences") / F.col("n"))).alias("tf"),
        F.count(F.lit(1)).alias("rows"),
    )


def merge_statistics(*parts: DataFrame) -> DataFrame:
    """Add up statistics of disjoint sets of document rows (same id may span parts)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("term", "doc_id").agg(F.sum("tf").alias("tf"), F.sum("rows").alias("rows"))


def build_grouped(docs: DataFrame, group_col: str, min_df: int = 1, max_df_ratio: float = 0.8) -> DataFrame:
    """Postings of one independent index per value of ``group_col``, in one job.

    Each group has its own N, document frequencies, band and idf.  The
    per-group sizes form a table with one row per group; it is broadcast
    only after its row count is checked.
    """
    stats = term_statistics(docs, (group_col,))
    sizes = stats.filter(F.col("term").isNull()).groupBy(group_col).agg(F.sum("rows").alias("_n"))
    n_groups = sizes.count()
    sizes_side = F.broadcast(sizes) if n_groups <= BROADCAST_VOCABULARY_ROWS else sizes
    df = stats.filter(F.col("term").isNotNull()).groupBy(group_col, "term").agg(F.count(F.lit(1)).alias("df"))
    max_df = F.floor(F.col("_n").cast("double") * F.lit(float(max_df_ratio)))
    n = F.col("_n").cast("double")
    vocab = (
        df.join(sizes_side, group_col)
        .filter((F.col("df") >= min_df) & (F.col("df") <= max_df))
        .select(group_col, "term", (F.log((n + 1.0) / (F.col("df").cast("double") + 1.0)) + 1.0).alias("idf"))
    )
    tf = stats.filter(F.col("term").isNotNull()).select(group_col, "term", "doc_id", "tf")
    return tf.join(vocab, [group_col, "term"]).select(
        group_col, "term", "doc_id", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"),
        F.substring("term", 1, 1).alias("bucket"),
    )


def document_frequency(stats: DataFrame) -> DataFrame:
    """``(term, df)`` from :func:`term_statistics`."""
    return stats.filter(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def max_df_for(total_docs: int, max_df_ratio: float) -> int:
    """Upper end of the document-frequency band: ``floor(N * ratio)`` in double."""
    return int(math.floor(float(total_docs) * float(max_df_ratio)))


def df_band(df: DataFrame, total_docs: int, min_df: int, max_df_ratio: float) -> DataFrame:
    """``(term, df, max_df, kept)`` for every term, both band ends inclusive."""
    max_df = max_df_for(total_docs, max_df_ratio)
    return df.select(
        "term",
        "df",
        F.lit(max_df).cast("bigint").alias("max_df"),
        ((F.col("df") >= min_df) & (F.col("df") <= max_df)).alias("kept"),
    )


def idf_column(total_docs: int, df_col: Column) -> Column:
    n = F.lit(total_docs).cast("double")
    return F.log((n + 1.0) / (df_col.cast("double") + 1.0)) + 1.0


def vocabulary(df: DataFrame, total_docs: int, min_df: int, max_df_ratio: float) -> DataFrame:
    """``(term, df, idf)`` of the terms kept by the band."""
    max_df = max_df_for(total_docs, max_df_ratio)
    return df.filter((F.col("df") >= min_df) & (F.col("df") <= max_df)).select(
        "term", "df", idf_column(total_docs, F.col("df")).alias("idf")
    )


def corpus_size(stats: DataFrame) -> int:
    """N: document rows, read from the marker groups of :func:`term_statistics`."""
    row = stats.filter(F.col("term").isNull()).agg(F.sum("rows")).first()
    return int(row[0] or 0)


def join_vocabulary(tf: DataFrame, vocab: DataFrame, vocabulary_rows: int | None,
                    broadcast_rows: int = BROADCAST_VOCABULARY_ROWS) -> DataFrame:
    """Postings rows: tf rows of kept terms with idf, tfidf and bucket."""
    side = vocab.select("term", "idf")
    if vocabulary_rows is not None and vocabulary_rows <= broadcast_rows:
        side = F.broadcast(side)
    return tf.join(side, "term").select(
        "term",
        "doc_id",
        "tf",
        "idf",
        (F.col("tf") * F.col("idf")).alias("tfidf"),
        F.substring("term", 1, 1).alias("bucket"),
    )


def top_terms(postings: DataFrame, k: int) -> DataFrame:
    """``(doc_id, rank, term, tfidf)``: the ``k`` postings of greatest weight of each document, ties by term."""
    order = Window.partitionBy("doc_id").orderBy(F.desc("tfidf"), "term")
    ranked = postings.select("doc_id", F.row_number().over(order).alias("rank"), "term", "tfidf")
    return ranked.filter(F.col("rank") <= int(k))


@dataclass
class IndexBuild:
    """A computed (not yet written) index.  ``release()`` frees the cached statistics."""

    postings: DataFrame
    vocabulary: DataFrame
    statistics: DataFrame
    total_docs: int
    min_df: int
    max_df_ratio: float

    def release(self) -> None:
        self.statistics.unpersist()


def build_from_statistics(stats: DataFrame, min_df: int = 1, max_df_ratio: float = 0.8,
                          broadcast_rows: int = BROADCAST_VOCABULARY_ROWS,
                          require_documents: bool = True) -> IndexBuild:
    """Postings and vocabulary from (cached) :func:`term_statistics` rows."""
    measured = stats.agg(
        F.sum(F.when(F.col("term").isNull(), F.col("rows"))).alias("n"),
        F.approx_count_distinct("term", 0.05).alias("terms"),
    ).first()
    total_docs = int(measured["n"] or 0)
    if total_docs == 0 and require_documents:
        raise ValueError("no documents to index")
    vocab = vocabulary(document_frequency(stats), total_docs, min_df, max_df_ratio)
    # The estimate bounds the kept vocabulary from above, with margin for its error.
    est_rows = int(measured["terms"] * 1.2) + 1
    tf = stats.filter(F.col("term").isNotNull()).select("term", "doc_id", "tf")
    postings = join_vocabulary(tf, vocab, est_rows, broadcast_rows)
    return IndexBuild(postings, vocab, stats, total_docs, min_df, max_df_ratio)


def build_index(docs: DataFrame, min_df: int = 1, max_df_ratio: float = 0.8,
                broadcast_rows: int = BROADCAST_VOCABULARY_ROWS) -> IndexBuild:
    """Compute the index of canonical documents ``(doc_id, title, text)`` with non-null ids.

    The per-(term, doc) statistics are cached (memory, spilling to disk) so
    the corpus is tokenized once for N, document frequency and postings.
    Raises ``ValueError`` when there are no documents.
    """
    stats = term_statistics(docs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build_from_statistics(stats, min_df, max_df_ratio, broadcast_rows)
    except Exception:
        stats.unpersist()
        raise

