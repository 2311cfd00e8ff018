"""Reading corpora and resolving which columns hold the id, title and text.

Corpora arrive under different column names.  Each role has an ordered list
of candidate names; an explicitly named column wins, otherwise the first
candidate present (exact, case-sensitive match) takes the role.  A corpus
without a text column cannot be indexed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column names that can take each role, the best first.
ROLE_COLUMNS = {
    "id": ["id", "doc_id", "page_id", "article_id", "url"],
    "title": ["title", "name", "article_title"],
    "text": ["text", "content", "body", "article", "document"],
}

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def resolve_roles(columns: list[str], **named: str | None) -> dict[str, str | None]:
    """The column that takes each role: the one ``named`` for it, or the best one present."""
    unknown = {column for column in named.values() if column} - set(columns)
    if unknown:
        raise ValueError(f"the corpus has no column {', '.join(sorted(unknown))}")
    best = {role: [c for c in wanted if c in columns] for role, wanted in ROLE_COLUMNS.items()}
    return {role: named.get(role) or (found[0] if found else None) for role, found in best.items()}


def column_roles(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: the column chosen for each role and whether it is usable."""
    rows = []
    for name, df in tables.items():
        roles = resolve_roles(df.columns)
        rows.append((name, roles["id"], roles["title"], roles["text"], roles["text"] is not None))
    return spark.createDataFrame(
        rows,
        "table_name string, id_column string, title_column string, text_column string, usable boolean",
    )


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Each column of a corpus with its 1-based position and Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, data_type string")


def _synthetic_id() -> Column:
    return F.monotonically_increasing_id().cast("string")


def canonical_documents(
    df: DataFrame,
    id_col: str | None = None,
    title_col: str | None = None,
    text_col: str | None = None,
    keep_null_text: bool = False,
) -> DataFrame:
    """Project any corpus onto ``(doc_id, title, text)``.

    ``doc_id`` is the id cast to string (null stays null); a corpus without an
    id column gets generated ids, distinct across rows.  Without a title
    column the title is ``doc-<doc_id>``.  Rows with null text are dropped
    unless ``keep_null_text`` is set.
    """
    roles = resolve_roles(df.columns, id=id_col, title=title_col, text=text_col)
    if roles["text"] is None:
        raise ValueError(f"none of the columns {df.columns} can take the text role")
    text = F.col(roles["text"]).cast("string")
    if roles["id"] is None:
        docs = df.select(_synthetic_id().alias("doc_id"), text.alias("text"), *(
            [F.col(roles["title"]).cast("string").alias("title")] if roles["title"] else []))
    else:
        docs = df.select(
            F.col(roles["id"]).cast("string").alias("doc_id"),
            text.alias("text"),
            *([F.col(roles["title"]).cast("string").alias("title")] if roles["title"] else []),
        )
    if roles["title"] is None:
        docs = docs.withColumn("title", F.concat(F.lit("doc-"), F.col("doc_id")))
    docs = docs.select("doc_id", "title", "text")
    if not keep_null_text:
        docs = docs.filter(F.col("text").isNotNull())
    return docs


def split_indexable(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split canonical documents into indexable rows and rows set aside for a null id."""
    return docs.filter(F.col("doc_id").isNotNull()), docs.filter(F.col("doc_id").isNull())


def read_json_corpus(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    schema: T.StructType | str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read JSON documents from a folder tree (recursively).

    ``multiline=False`` reads JSON Lines (one object per line);
    ``multiline=True`` reads files that each hold one JSON value, such as an
    array of objects spread over many lines.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("multiLine", multiline)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def load_json_documents(
    spark: SparkSession,
    lines_paths: list[str] = (),
    array_paths: list[str] = (),
    schema: T.StructType | str | None = None,
    id_col: str | None = None,
    title_col: str | None = None,
    text_col: str | None = None,
) -> DataFrame:
    """Canonical documents from JSON deliveries in two layouts.

    ``lines_paths`` are folder trees of JSON Lines files (one object per
    line); ``array_paths`` hold files that are each one JSON array spread
    over many lines.  Both are read recursively; a field left out of an
    object is null.  Without ``schema`` each layout's schema is inferred
    and the two are aligned by name.
    """
    parts = [read_json_corpus(spark, p, multiline=False, schema=schema) for p in lines_paths]
    parts += [read_json_corpus(spark, p, multiline=True, schema=schema) for p in array_paths]
    if not parts:
        raise ValueError("no JSON input given")
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p, allowMissingColumns=True)
    return canonical_documents(raw, id_col, title_col, text_col)
