"""Keeping a written index current without re-tokenizing the whole corpus.

Indexes built with ``keep_statistics`` store the un-banded per-(term, doc)
statistics next to the postings.  Adding rows tokenizes only the new rows
and adds their statistics; removing ids drops their statistics.  N, document
frequency, band and idf are then derived again, because every idf depends
on N, and the postings are rewritten as a new generation of the index; the
stats row, written last, switches readers to it.  Each applied batch is
recorded in the stats row, so applying the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import index as ix
from inkwell.sources import index_store as store
from inkwell.sources.corpus import split_indexable


def _write_generation(spark: SparkSession, root: str, meta: dict, stats: DataFrame, metadata: DataFrame,
                      applied: list[str]) -> None:
    stats = stats.checkpoint(eager=True)
    build = ix.build_from_statistics(stats, meta["min_df"], meta["max_df_ratio"], require_documents=False)
    store.write_tables(spark, build, metadata, root, "overwrite", meta.get("partitions"),
                       meta.get("description") or "", applied_batches=applied, keep_statistics=True)


def add_documents(spark: SparkSession, root: str, new_docs: DataFrame, batch_id: str) -> bool:
    """Add canonical document rows to a stored index; False if the batch was applied before.

    Rows with a null id are not indexed.
    """
    meta = store.read_stats(spark, root)
    if meta is None:
        raise ValueError(f"no index stats under {root}")
    applied = list(meta.get("applied_batches") or [])
    if batch_id in applied:
        return False
    good, _ = split_indexable(new_docs)
    old_stats = store.read_statistics(spark, root, meta)
    merged = ix.merge_statistics(old_stats, ix.term_statistics(ix.spread(good)))
    metadata = store.read_metadata(spark, root, meta).unionByName(good.select("doc_id", "title"))
    _write_generation(spark, root, meta, merged, metadata, applied + [batch_id])
    return True


def remove_documents(spark: SparkSession, root: str, doc_ids: DataFrame, batch_id: str) -> bool:
    """Remove every row of the given ids (column ``doc_id``) from a stored index."""
    meta = store.read_stats(spark, root)
    if meta is None:
        raise ValueError(f"no index stats under {root}")
    applied = list(meta.get("applied_batches") or [])
    if batch_id in applied:
        return False
    ids = doc_ids.select(F.col("doc_id").cast("string")).distinct()
    kept = store.read_statistics(spark, root, meta).join(ids, "doc_id", "left_anti")
    metadata = store.read_metadata(spark, root, meta).join(ids, "doc_id", "left_anti")
    _write_generation(spark, root, meta, kept, metadata, applied + [batch_id])
    return True
