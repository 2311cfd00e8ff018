"""An index kept in segments: a batch of documents costs what it brings.

Layout::

    <root>/segments/<name>/terms       Parquet (term, doc_id, tf, rows, number) by bucket, in ranges of term and document
    <root>/segments/<name>/documents   Parquet (doc_id, title, number)
    <root>/segments/<name>/rejected    Parquet, the rows without an id
    <root>/manifest                    JSON, one object per batch and per merge

Batches are numbered in the order in which they were added, and every stored row
carries the number of its batch.  So the index can be read as it was after any of
them, also when several were written together or merged since.

A segment counts once its objects are in the manifest, which is the last step of
writing it, so a job that stops before changes nothing.  Document frequency, idf
and the frequency band depend on the whole corpus and are derived on reading.
Merging writes one segment for several and names them as replaced.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from inkwell.operators import index as ix
from inkwell.sources import index_store
from inkwell.sources.corpus import split_indexable

MANIFEST = "name string, batch string, number long, documents long, pairs long, replaces array<string>"
TERMS = "term string, doc_id string, tf double, rows long, number long, bucket string"
DOCUMENTS = "doc_id string, title string, number long"
#: Segment folders that this process wrote; only these are ever removed.
_written: set[str] = set()


def manifest(spark: SparkSession, root: str) -> list:
    """All objects of the manifest, one per batch and merge; empty for a new index."""
    try:
        return spark.read.schema(MANIFEST).json(f"{root}/manifest").collect()
    except AnalysisException:
        return []


def live_segments(entries: list) -> list[str]:
    """Names of the segments that make up the index, without those a merge replaced."""
    replaced = {name for entry in entries for name in entry.replaces or []}
    return sorted({entry.name for entry in entries} - replaced)


def _write_segment(spark: SparkSession, root: str, statistics: DataFrame, metadata: DataFrame) -> str:
    name = uuid.uuid4().hex[:12]
    path = f"{root}/segments/{name}"
    _written.add(path)
    (statistics.withColumn("bucket", F.substring("term", 1, 1))
     .repartitionByRange("bucket", "term", "doc_id").sortWithinPartitions("bucket", "term", "doc_id")
     .write.partitionBy("bucket").parquet(f"{path}/terms"))
    metadata.select("doc_id", "title", "number").write.parquet(f"{path}/documents")
    return name


def _commit(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").json(f"{root}/manifest")


def _counts(spark: SparkSession, path: str, schema: str) -> dict[int, int]:
    return {row.number: row["count"] for row in spark.read.schema(schema).parquet(path).groupBy("number").count().collect()}


def add_batches(spark: SparkSession, root: str, docs: DataFrame, batches: list[str]) -> list[str]:
    """Add the named batches, in this order, as one segment; returns those that were new.

    ``docs`` are canonical documents with the name of their batch in ``batch``.
    Batches added before are skipped, so a job that stopped goes on after the last
    finished one.  Only the new documents are read and written.  Rows with a null id
    are set aside.
    """
    entries = manifest(spark, root)
    known = {entry.batch for entry in entries}
    new = [batch for batch in dict.fromkeys(batches) if batch not in known]
    if not new:
        return []
    start = 1 + max((entry.number for entry in entries if entry.batch is not None), default=0)
    numbers = {batch: start + place for place, batch in enumerate(new)}
    number = F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))[F.col("batch")]
    docs = docs.filter(F.col("batch").isin(new)).withColumn("number", number.cast("long"))
    good, rejected = split_indexable(docs)
    statistics = ix.term_statistics(ix.spread(good), ("number",)).filter(F.col("term").isNotNull())
    name = _write_segment(spark, root, statistics, good)
    path = f"{root}/segments/{name}"
    rejected.write.parquet(f"{path}/rejected")
    documents, pairs = _counts(spark, f"{path}/documents", DOCUMENTS), _counts(spark, f"{path}/terms", TERMS)
    _commit(spark, root, [(name, batch, n, documents.get(n, 0), pairs.get(n, 0), []) for batch, n in numbers.items()])
    return new


def add_batch(spark: SparkSession, root: str, docs: DataFrame, batch: str) -> bool:
    """Add canonical documents as a batch of their own; False if it was added before."""
    return bool(add_batches(spark, root, docs.withColumn("batch", F.lit(batch)), [batch]))


def _read(spark: SparkSession, root: str, entries: list, table: str, schema: str, last: int | None = None) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(f"{root}/segments/{name}/{table}") for name in live_segments(entries)]
    union = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        union = union.unionByName(part)
    return union if last is None else union.filter(F.col("number") <= last)


def read_postings(spark: SparkSession, root: str, min_df: int = 1, max_df_ratio: float = 0.8,
                  terms: list[str] | None = None, as_of: str | None = None) -> DataFrame:
    """Postings of the whole corpus, equal to those of an index built at once.

    With ``terms`` only their postings are read, from their buckets alone.  With
    ``as_of``, the name of a batch, the index is read as it was after that batch.
    """
    return _derived(spark, root, min_df, max_df_ratio, terms, as_of).postings


def _derived(spark: SparkSession, root: str, min_df: int, max_df_ratio: float, terms: list[str] | None = None,
             as_of: str | None = None) -> ix.IndexBuild:
    entries = manifest(spark, root)
    added = {entry.batch: entry for entry in entries if entry.batch is not None}
    last = None if as_of is None else added[as_of].number
    total = sum(entry.documents for entry in added.values() if last is None or entry.number <= last)
    stored = _read(spark, root, entries, "terms", TERMS, last)
    if terms is not None:
        stored = stored.filter(F.col("bucket").isin(sorted({t[0] for t in terms})) & F.col("term").isin(terms))
    # An id may have rows in several batches.
    statistics = stored.groupBy("bucket", "term", "doc_id").agg(F.sum("tf").alias("tf"))
    vocabulary = ix.vocabulary(ix.document_frequency(statistics), total, min_df, max_df_ratio)
    return ix.IndexBuild(ix.join_vocabulary(statistics, vocabulary, None), vocabulary, statistics, total, min_df, max_df_ratio)


def store_index(spark: SparkSession, root: str, target: str, min_df: int = 1, max_df_ratio: float = 0.8,
                description: str = "") -> None:
    """Write the index as it is now to ``target``, with weights, metadata and stats, in place of an older one there.

    The stats name the batches it holds; if the index at ``target`` has them all, nothing is written.
    """
    batches = sorted(entry.batch for entry in manifest(spark, root) if entry.batch is not None)
    current = index_store.read_stats(spark, target)
    if current is not None and current["applied_batches"] == batches:
        return
    build = _derived(spark, root, min_df, max_df_ratio)
    build.statistics.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index_store.write_tables(spark, build, read_metadata(spark, root), target, "overwrite", None, description,
                                 applied_batches=batches)
    finally:
        build.release()


def index_growth(spark: SparkSession, root: str, min_df: int = 1, max_df_ratio: float = 0.8) -> DataFrame:
    """One row per batch: batch, documents, pairs, total_docs, and the postings readable after it.

    One pass over the stored pairs, whatever the number of batches.  A term's
    frequency only changes with batches that bring new documents for it.  Between
    two such batches it counts from the one where the band, which widens with the
    corpus, has reached it.
    """
    entries = manifest(spark, root)
    added = sorted((entry for entry in entries if entry.batch is not None), key=lambda entry: entry.number)
    rows, caps, total = [], [], 0
    for entry in added:
        total += entry.documents
        caps.append(ix.max_df_for(total, max_df_ratio))
        rows.append((entry.number, entry.batch, entry.documents, entry.pairs, total))
    batches = spark.createDataFrame(rows, "number long, batch string, documents long, pairs long, total_docs long")
    if not rows:
        return batches.drop("number").withColumn("postings", F.lit(0).cast("long"))
    by_term = Window.partitionBy("term").orderBy("number")
    widths = F.array(*(F.lit(cap).cast("long") for cap in caps))
    reached = F.size(F.filter(widths, lambda cap: cap < F.col("df"))) + F.lit(added[0].number)
    changes = (
        _read(spark, root, entries, "terms", TERMS)
        .groupBy("term", "doc_id").agg(F.min("number").alias("number"))
        .groupBy("term", "number").agg(F.count(F.lit(1)).alias("new"))
        .select(F.sum("new").over(by_term).alias("df"), "number", F.lead("number").over(by_term).alias("until"))
        .filter(F.col("df") >= min_df)
        .withColumn("since", F.greatest("number", reached))
        .filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
        .select(F.inline(F.array(F.struct(F.col("since").alias("number"), F.col("df").alias("change")),
                                 F.struct(F.col("until").alias("number"), (-F.col("df")).alias("change")))))
        .groupBy("number").agg(F.sum("change").alias("change"))
    )
    # One row per batch, so this window is small.
    upto = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("number"))
    return batches.join(changes, "number", "left").select("batch", "documents", "pairs", "total_docs", upto.alias("postings"))


def read_metadata(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, title)`` of every indexed row."""
    return _read(spark, root, manifest(spark, root), "documents", DOCUMENTS).select("doc_id", "title")


def files_per_bucket(spark: SparkSession, root: str) -> DataFrame:
    """``(bucket, files)``: how many files hold the current postings of each bucket."""
    paths = [f"{root}/segments/{name}/terms" for name in live_segments(manifest(spark, root))]
    if not paths:
        return spark.createDataFrame([], "bucket string, files long")
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        .load(paths).select(F.regexp_extract("path", r"/bucket=([^/]+)/", 1).alias("bucket"))
    )
    return listed.groupBy("bucket").agg(F.count(F.lit(1)).alias("files"))


def _remove_written(spark: SparkSession, root: str, names: list[str]) -> None:
    for path in {f"{root}/segments/{name}" for name in names} & _written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _written.discard(path)


def merge_segments(spark: SparkSession, root: str, clean_up: bool = False, names: list[str] | None = None) -> bool:
    """Rewrite segments (default: all) as one, in sorted files whose ranges don't overlap; False if there is only one.

    The old segments stay readable until the new one is in the manifest.  With
    ``clean_up`` the folders of replaced segments go afterwards, if this process
    wrote them; leave it off while other jobs may still read them.
    """
    entries = manifest(spark, root)
    old = [name for name in live_segments(entries) if names is None or name in names]
    if len(old) < 2:
        return False
    chosen = [entry for entry in entries if entry.name in old]
    statistics = _read(spark, root, chosen, "terms", TERMS).drop("bucket")
    merged = _write_segment(spark, root, statistics, _read(spark, root, chosen, "documents", DOCUMENTS))
    _commit(spark, root, [(merged, None, None, sum(entry.documents for entry in chosen), None, old)])
    if clean_up:
        _remove_written(spark, root, old)
    return True


def merge_alike(spark: SparkSession, root: str, fan: int = 8, clean_up: bool = False) -> int:
    """Merge segments of similar size wherever there are ``fan`` of them; returns the number of merges.

    Sizes are alike if they have the same power of ``fan``.  So a document is
    rewritten about once for each such power, however many batches are added.
    """
    merges = 0
    while True:
        entries = manifest(spark, root)
        alike = defaultdict(list)
        for name in live_segments(entries):
            documents = sum(entry.documents for entry in entries if entry.name == name)
            alike[int(math.log(max(documents, 1), fan) + 1e-9)].append(name)
        full = [names for _, names in sorted(alike.items()) if len(names) >= fan]
        if not full:
            return merges
        merge_segments(spark, root, clean_up, full[0])
        merges += 1
