"""Find secrets in texts and link the parts of credentials that come in several pieces.

Three patterns stand on their own: assignments to a name such as ``password``,
access identifiers, and long hexadecimal strings.  Other strings are weak
candidates: long mixed strings that could be a secret key, endpoints or
addresses that a key could open, and the user and password of an endpoint.
Weak candidates are reported only where complementary parts stand close
together: a possible key needs an identifier or an endpoint in its scope, an
endpoint needs a secret.  Checksums and commit hashes complete nothing, nor does
a part of the endpoint itself, but for its password.

Masking takes out secrets.  Endpoints and addresses stay readable around them.

Spans count code points from 0, with the end exclusive.  Null and empty texts
have no spans.  Rows that repeat a doc_id with another text have their own
spans; exact copies of a row share theirs.  Rows without a doc_id are told
apart by their text.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm import batches

#: Pattern of each kind, and the least length of its given group.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {
    "assign": (ASSIGN, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "key": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-]))"
        r"(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}", 0, 40),
    "endpoint": (r"(?:https?|jdbc|s3|ssh|ftp|postgres|mysql|mongodb|redis)[a-z:]*://[^\s\"'<>]+", 0, 8),
    "address": (r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{1,5})?(?![0-9.])", 0, 7),
    "login": (r"(?<=://)[^\s/@:\"'<>]*:[^\s/@\"'<>]+(?=@)", 0, 2),
}
#: What every text with a match of a kind contains.  Most texts lack it, and looking for it is much faster than the pattern.
CONTAINED = {"access": "AKIA", "endpoint": "://", "login": "://"}
#: Kinds that complete each other within a scope.
COMPLEMENTS = {
    "key": ("access", "endpoint", "address"),
    "endpoint": ("assign", "access", "key", "login"),
    "address": ("assign", "access", "key"),
    "login": ("endpoint",),
}
#: Kinds that hold no secret themselves; masking leaves them.
PLACES = ("endpoint", "address")
#: Code points between two parts of one credential, at most.
SCOPE = 200
#: What stands in a text for a span that was taken out.
MASK = "[REMOVED]"
ROW = ["doc_id", "text_key"]
ORDER = {kind: place for place, kind in enumerate([*STRONG, *WEAK])}


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Lengths around each match: the text before it, the match, and its given group."""
    length = lambda texts: F.transform(texts, lambda x: F.length(x).cast("long"))
    found = F.arrays_zip(
        length(F.split(text, pattern, -1)).alias("gap"),
        length(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("hit"),
        length(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("part"),
    )
    return F.when(text.contains(CONTAINED.get(kind, "")) & text.rlike(pattern), found)


def scan(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) without their texts, and what each pattern matched."""
    text = F.coalesce("text", F.lit(""))
    kinds = [
        _matches(text, kind, pattern, group).alias(kind)
        for kind, (pattern, group, _) in {**STRONG, **WEAK}.items()
    ]
    return batches.saved(docs.select("doc_id", _text_key(), *kinds), "scanned")


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def spans(scanned: DataFrame) -> DataFrame:
    """doc_id, text_key, kind, start and end of strong spans and of linked weak ones."""
    each = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"), F.col(kind).alias("found"))
            for kind, (_, _, least) in {**STRONG, **WEAK}.items()
        )
    )
    hit = F.coalesce(*(F.col(kind) for kind in ORDER)).isNotNull()
    before = Window.partitionBy(*ROW, "kind").orderBy("pos")
    parts = (
        scanned.filter(hit)
        .dropDuplicates(ROW)
        .select(*ROW, F.explode(each).alias("of"))
        .select(*ROW, "of.kind", "of.least", F.posexplode("of.found"))
        .withColumn("end", F.sum(F.col("col.gap") + F.col("col.hit")).over(before))
        .filter(F.col("col.part") >= F.col("least"))
        .select(*ROW, "kind", (F.col("end") - F.col("col.hit")).alias("start"), "end")
    )
    parts = batches.saved(parts, "parts")
    return parts.filter(F.col("kind").isin(*STRONG)).unionByName(_linked(parts))


def _linked(parts: DataFrame) -> DataFrame:
    """Weak candidates with a complementary part in their scope.

    An interval join: both sides are laid on cells as wide as a scope, so that
    only spans of one stretch of one document meet.
    """
    cells = lambda margin: F.explode(
        F.sequence(
            F.floor((F.col("start") - margin) / SCOPE).cast("long"),
            F.floor((F.col("end") + margin) / SCOPE).cast("long"),
        )
    )
    needs = F.create_map(
        *(x for kind, kinds in COMPLEMENTS.items() for x in (F.lit(kind), F.array(*map(F.lit, kinds))))
    )
    weak = parts.filter(F.col("kind").isin(*WEAK)).withColumns({"cell": cells(SCOPE), "needs": needs[F.col("kind")]})
    other = parts.select(
        *(F.col(name).alias(f"other_{name}") for name in parts.columns), cells(0).alias("other_cell")
    )
    # A login completes the endpoint that it is part of; all other parts must stand beside each other.
    apart = (F.col("other_end") <= F.col("start")) | (F.col("end") <= F.col("other_start"))
    login = (F.col("kind") == "login") | (F.col("other_kind") == "login")
    close = (
        F.col("doc_id").eqNullSafe(F.col("other_doc_id"))
        & (F.col("text_key") == F.col("other_text_key"))
        & (F.col("cell") == F.col("other_cell"))
        & F.array_contains("needs", F.col("other_kind"))
        & (F.col("other_start") <= F.col("end") + SCOPE)
        & (F.col("start") <= F.col("other_end") + SCOPE)
        & (apart != login)
    )
    return weak.join(other, close, "left_semi").select(parts.columns).distinct()


def credential_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (start, place, kind, end).

    Spans stand in order of start, then of kind as listed in this module.
    """
    scanned = scan(docs)
    place = F.create_map(*(x for kind, n in ORDER.items() for x in (F.lit(kind), F.lit(n))))
    found = (
        spans(scanned)
        .groupBy(*ROW)
        .agg(F.sort_array(F.collect_list(F.struct("start", place[F.col("kind")].alias("place"), "kind", "end"))).alias("spans"))
    )
    rows = scanned.select(*ROW)
    return rows.join(found, _same_row(rows, found), "left").select(
        rows["doc_id"], F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")
    )


def mask_credentials(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; overlapping spans become one."""
    before = Window.partitionBy(*ROW).orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    cuts = (
        spans(scan(docs))
        .filter(~F.col("kind").isin(*PLACES))
        .withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*ROW, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    )
    # The row is one column here, so that no name of it can clash with those of the cuts.
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    kept = F.expr(
        "transform(sequence(0, size(cuts)), i -> substring(row.text,"
        " cast(if(i = 0, 0, cuts[i - 1].end) as int) + 1,"
        " cast(if(i = size(cuts), length(row.text), cuts[i].start) - if(i = 0, 0, cuts[i - 1].end) as int)))"
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    masked = F.when(F.col("cuts").isNotNull(), F.array_join(kept, MASK)).otherwise(F.col("row.text"))
    return rows.join(cuts, same, "left").select(
        *(masked.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns)
    )
