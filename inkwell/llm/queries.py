"""The operators of this subpackage applied to whole tables.

Each job takes a session and a folder with one ``<table>.parquet`` per table
and returns one row per document, piece or result, with checksums where the
operator's own output is text or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import (
    credentials,
    decontaminate,
    language_id,
    licenses,
    ngram_join,
    packing,
    phrases,
    quality,
    sharding,
    suffix_dedup,
    token_alignment,
    token_files,
    tokens,
    topk,
)
from inkwell.plans.tables import read_table
from inkwell.sources import storage

#: Documents whose hash leaves this remainder are kept from learning and serve as a test.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"
#: The same for language prediction.
LANGUAGE_HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, false)"
#: Score from which a document counts as good.
GOOD = 0.3


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokens.default_tokenizer())


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding, over components in 64ths."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = read_table(spark, tables_dir, "embeddings").filter(finite).select(
        F.col("vec_id").alias("id"),
        F.expr("transform(embedding, x -> cast(floor(64 * cast(x as double)) as long))").alias("vector"),
    )
    return topk.top_inner_products(vectors.filter("id % 20 = 0"), vectors, 20)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts and a checksum of the strong spans, and all spans."""
    found = credentials.credential_spans(read_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
    strong = F.filter("spans", lambda x: x["kind"].isin(*credentials.STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in credentials.STRONG),
        F.sha2(written(strong).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shard_documents(documents, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 200 bytes and more that occur again, and sum up what is left."""
    left = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    documents, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.leaked_items(documents, items)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = quality.score_documents(documents, labels, learn=f"not ({HELD_OUT})")
    return scored.select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids to ORC files and index what the files hold."""
    path = storage.new_location(spark, "token-files")
    documents = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(documents, path, tokens.default_tokenizer())
    return token_files.token_index(token_files.read_token_files(spark, path))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the byte-level and the sentence-piece tokens of all documents."""
    return token_alignment.align_tokenizers(
        read_table(spark, tables_dir, "documents"),
        tokens.default_tokenizer("byte_bpe_50k.json"),
        tokens.default_tokenizer("piece_bpe_32k.model"),
    )


def bound_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language in all documents whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents")
    predicted = language_id.predict_language(documents, documents.filter(f"not {LANGUAGE_HELD_OUT}"))
    return predicted.select("doc_id", F.expr(LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score")
