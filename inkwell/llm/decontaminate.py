"""Find benchmark items that training documents contain.

A document is compared with an item through windows of the item's length.  A
window is looked at where the document shares a five-word shingle with the
item, at the place where the item would then begin; without such a place no
similarity above zero is possible.  Each window and each item gets two SimHash
fingerprints, of its weighted and of its plain shingles.  Pairs that differ in
more than ``RADIUS`` bits of both are left out, and the rest are compared exactly.

A shingle weighs less the more item texts share it, so an item is found by its
own part where the passage it shares is changed.  Shingles that the item lacks
weigh no more than its own do on average.  The plain similarity counts where it
is higher, so a copy with a change in the item's own part is found as well.

Words are runs of letters, marks and digits in lower case.  Null and empty
texts, and items of fewer than five words, match nothing.  A repeated row is
reported once.  A passage that several items share counts for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches

WORDS = 5
#: Jaccard similarity, weighted or plain, from which a window counts as a copy of an item.
SIMILAR = 0.75
#: At a similarity of 0.75 fingerprints differ in 11 of 64 bits on average, with
#: a deviation of 3, so this radius keeps all but one in 30,000 of such pairs.
RADIUS = 23
#: Item shingles up to which they are sent to every task (about 24 bytes each).
BROADCAST_ROWS = 2_000_000
#: Keys of texts up to which they are sent to every task (8 bytes each).
BROADCAST_KEYS = 500_000
ROW = ["doc_key", "text_key"]


def _shingled(rows: DataFrame) -> DataFrame:
    """Add ``shingles``: the hash of the five words that start at each word.

    They are unpacked with outer generators only: for the others Spark adds a
    filter that would split the text anew for every word.
    """
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")
    hashes = ", ".join(f"words[i + {k}]" for k in range(WORDS))
    return rows.withColumn("words", F.split(F.trim(plain), " ")).withColumn(
        "shingles",
        F.expr(
            f"if(size(words) < {WORDS}, array(), "
            f"transform(sequence(0, size(words) - {WORDS}), i -> xxhash64({hashes})))"
        ),
    ).drop("words")


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted and plain SimHash of each group of rows (keys, shingle, weight), its weight and its size.

    The votes for a bit are counted over the group's list of shingles, which is as
    long as an item.  A column of its own for each bit would make plans that take
    hundreds of megabytes to compile.
    """
    votes = "aggregate(held, 0L, (sum, one) -> sum + (shiftrightunsigned(one.shingle, bit) & 1L) * {weight})"
    bits = (
        "aggregate(sequence(0, 63), 0L, (bits, bit) -> "
        f"bits | if(2 * {votes} > {{most}}, shiftleft(1L, bit), 0L))"
    )
    return (
        rows.groupBy(*keys)
        .agg(F.sum("weight").alias("total"), F.count("*").alias("n"), F.collect_list(F.struct("shingle", "weight")).alias("held"))
        .select(
            *keys, "total", "n",
            F.expr(bits.format(weight="one.weight", most="total")).alias("fingerprint"),
            F.expr(bits.format(weight="1L", most="n")).alias("plain_fingerprint"),
        )
    )


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, start_word and similarity of items found in ``docs``.

    ``docs`` has doc_id and text, ``items`` item_id and text.  An item found
    several times in a document is reported where it is most similar.
    """
    parts = _shingled(items.select("item_id", "text").distinct()).select(
        "item_id",
        F.size("shingles").alias("length"),
        F.xxhash64("shingles").alias("wording"),
        F.posexplode_outer("shingles").alias("place", "shingle"),
    )
    # An item listed under several ids counts once.
    spread = parts.groupBy("shingle").agg(F.countDistinct("wording").alias("n"))
    weight = F.greatest(F.lit(1), F.floor(16 / F.col("n"))).cast("long")
    parts = batches.saved(parts.join(spread.select("shingle", weight.alias("weight")), "shingle"), "items")
    sent = F.broadcast if parts.count() <= BROADCAST_ROWS else lambda frame: frame

    # As a JSON-like text a missing doc_id is a key like any other.
    rows = docs.select(
        F.to_json(F.struct("doc_id")).alias("doc_key"), F.xxhash64("text").alias("text_key"), "text"
    )
    hits = _shingled(rows).select(*ROW, F.posexplode_outer("shingles").alias("at", "shingle"))
    windows = batches.saved(
        hits.join(sent(parts), "shingle")
        .select(*ROW, "item_id", "length", (F.col("at") - F.col("place")).alias("start"))
        .distinct(),
        "windows",
    )
    found = batches.saved(
        windows.groupBy(*ROW).agg(F.collect_set(F.struct("start", "length")).alias("windows")), "found"
    )
    # Where few texts hold a window, only those leave their partitions.
    if found.count() <= BROADCAST_KEYS:
        rows = rows.join(F.broadcast(found.select("text_key").distinct()), "text_key", "left_semi")
    first = F.greatest(F.col("window.start"), F.lit(0))
    inside = F.slice("shingles", first + 1, F.greatest(F.col("window.start") + F.col("window.length") - first, F.lit(0)))
    window = [*ROW, "start", "length"]
    held = (
        _shingled(rows.join(found, ROW).dropDuplicates(ROW))
        .withColumn("window", F.explode_outer("windows"))
        .select(*ROW, "window.*", F.explode_outer(F.array_distinct(inside)).alias("shingle"))
    )
    weights = parts.select("shingle", "weight").distinct()
    held = batches.saved(
        held.join(sent(weights), "shingle", "left").fillna({"weight": 16}), "window-shingles"
    )
    of_items = _fingerprints(parts.select("item_id", "shingle", "weight").distinct(), ["item_id"])
    of_items = of_items.select("item_id", *(F.col(name).alias(f"item_{name}") for name in of_items.columns[1:]))
    close = lambda name: F.bit_count(F.col(name).bitwiseXOR(F.col(f"item_{name}"))) <= RADIUS
    near = (
        windows.join(_fingerprints(held, window), window)
        .join(of_items, "item_id")
        .filter(close("fingerprint") | close("plain_fingerprint"))
    )
    shared = (
        near.join(held.drop("weight"), window)
        .join(parts.select("item_id", "shingle", "weight").distinct(), ["item_id", "shingle"])
        .groupBy(*window, "item_id", "total", "n", "item_total", "item_n")
        .agg(F.sum("weight").alias("common"), F.count("*").alias("n_common"))
    )
    lacking = F.col("n") - F.col("n_common")
    foreign = F.least(F.col("total") - F.col("common"), lacking * F.col("item_total") / F.col("item_n"))
    similarity = F.greatest(
        F.col("common") / (F.col("item_total") + foreign), F.col("n_common") / (F.col("item_n") + lacking)
    )
    return (
        shared.withColumn("similarity", similarity)
        .filter(F.col("similarity") >= SIMILAR)
        .withColumn("doc_id", F.from_json("doc_key", docs.select("doc_id").schema)["doc_id"])
        .groupBy("doc_id", "item_id")
        .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start_word"), F.max("similarity").alias("similarity"))
    )
