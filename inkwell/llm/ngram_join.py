"""Link documents whose sets of word shingles are similar, by signature trees.

The set of a document holds its distinct five-word shingles as 64-bit hashes.
Equal sets form one node.  Two nodes can only be similar if they share one of
their ``LOWEST`` smallest hashes.  That is certain for small sets.  For large
sets of similarity 0.75 the chance that the first 24 hashes of the union all
miss the intersection is below 0.25**24, less than 1 in 10**14.

Nodes that share such a hash meet in a signature tree.  Its leaves hold a
bitmap of the shingles and the size of the set.  Inner nodes hold the
OR-combined bitmaps and the range of sizes below them.  A traversal of pairs
of tree nodes drops a pair as soon as the largest overlap that bitmaps and
sizes allow is too small.  What remains is compared exactly.  Links are first
sought between neighbours in order of size, so that large groups of near
copies are joined without forming all their pairs.  That is done twice, and the
traversal then looks at pairs from different groups only.

Only the groups are returned, not the links.  Pairs within a group that is
already joined are never compared, so the links found are not all there are.

A text with fewer words than a shingle counts as one shingle.  Null, empty and
blank texts have empty sets and are linked with nothing.  Rows that repeat a
doc_id count as one document that holds each of its texts.  Rows without a
doc_id get no component.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm import batches
from inkwell.llm.components import components

WORDS, LOWEST, BITS, FANOUT = 5, 24, 4096, 8
#: Similarity as a fraction of whole numbers: 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Nodes of one hash that a single tree holds, and rows that one task gets.
TREE_ROWS, BLOCK_ROWS = 2_048, 20_000
#: Blocks that share the trees of one group of similar nodes.
SPREAD = 4
#: Rows before a row, in order of size, among which its likeliest partner is sought.
NEIGHBOURS = 32
#: Pairs of tree nodes that are looked at together; bounds the memory of a traversal.
PAIRS_AT_ONCE = 8_192
#: Pairs of ids up to which a list of texts or groups is sent to every task (16 bytes each).
BROADCAST_ROWS = 250_000
#: Bytes of text whose words a task holds at once; they take some twenty times as much memory.
TEXT_BYTES = 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text starts."""
    # A new array, since ascii_lower misreads the offsets of a slice.
    texts = pc.if_else(pc.is_valid(texts), texts.cast(pa.large_string()), "")
    spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"[\t-\r]", " ")
    words = pc.split_pattern(spaced, " ")
    flat, row = words.flatten(), pc.list_parent_indices(words)
    real = pc.not_equal(flat, "")
    coded = pc.dictionary_encode(flat.filter(real))
    row = row.filter(real).to_numpy()
    names = coded.dictionary.to_pandas().to_numpy(dtype=object)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    word = hashes[coded.indices.to_numpy()] if len(names) else hashes
    counts = np.bincount(row, minlength=len(texts))
    ends = np.cumsum(counts)
    # A shingle starts at each word with four more words behind it, or at a short text's first.
    left = np.repeat(ends, counts) - np.arange(len(word))
    first = np.arange(len(word)) == np.repeat(ends - counts, counts)
    starts = np.flatnonzero((left >= WORDS) | first)
    value = np.zeros(len(starts), np.uint64)
    for k in range(WORDS):
        there = left[starts] > k
        value[there] = _mixed(value[there] ^ word[starts[there] + k]) + np.uint64(k + 1)
    value, owner = _mixed(value).view(np.int64), row[starts]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int64)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def signed_texts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`signatures` for batches of (doc_id, text)."""
    for batch in batches.pieces(rows, "text", TEXT_BYTES):
        value, starts = shingle_sets(batch.column("text"))
        sizes = np.diff(starts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        total = np.concatenate([[0], np.cumsum(_mixed(value.view(np.uint64) * np.uint64(3)))]).astype(np.uint64)
        node = _mixed(total[starts[1:]] - total[starts[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        low = np.arange(len(value)) - starts[owner] < LOWEST
        bits = np.zeros((len(sizes), BITS), bool)
        bits[owner, value & (BITS - 1)] = True
        packed = np.packbits(bits, axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(node),
                pa.array(sizes),
                _lists(value[low], np.concatenate([[0], np.cumsum(np.minimum(sizes, LOWEST))])),
                pa.array([x.tobytes() for x in packed], pa.binary()),
            ],
            names=["doc_id", "node", "n_shingles", "lowest", "bitmap"],
        )


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, node (a hash of the whole set), n_shingles, lowest hashes and bitmap of each row."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed_texts, "doc_id long, node long, n_shingles long, lowest array<long>, bitmap binary"
    )


class SignatureTree:
    """Trees over rows sorted by (tree, size), one for each value of ``tree``."""

    def __init__(self, tree: np.ndarray, size: np.ndarray, bitmap: np.ndarray, group: np.ndarray):
        count = np.bitwise_count(bitmap).sum(1).astype(np.int64)
        # Per level: bitmaps, least size, most shingles beyond the set bits, least and largest group, tree.
        self.levels = [(bitmap, size, size - count, group, group, tree)]
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tree) > len(np.unique(tree)):
            begins = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
            place = np.arange(len(tree)) - np.repeat(begins, np.diff(np.r_[begins, len(tree)]))
            starts = np.flatnonzero(place % FANOUT == 0)
            bits, least, beyond, low, high, _ = self.levels[-1]
            self.children.append((starts, np.r_[starts[1:], len(tree)]))
            tree = tree[starts]
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, starts, axis=0),
                    np.minimum.reduceat(least, starts),
                    np.maximum.reduceat(beyond, starts),
                    np.minimum.reduceat(low, starts),
                    np.maximum.reduceat(high, starts),
                    tree,
                )
            )

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of tree nodes may hold a similar pair from two groups."""
        bits, least, beyond, low, high, _ = self.levels[level]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(1).astype(np.int64) + np.minimum(beyond[a], beyond[b])
        same = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        return ((100 + PERCENT) * overlap >= PERCENT * (least[a] + least[b])) & ~same

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Each leaf beside the likeliest partner from another group among those just before it."""
        bits, _, _, group, _, tree = self.levels[0]
        best, like = np.full(len(tree), -1), np.zeros(len(tree))
        for back in range(1, min(NEIGHBOURS, len(tree) - 1) + 1):
            common = np.bitwise_count(bits[back:] & bits[:-back]).sum(1)
            either = np.bitwise_count(bits[back:] | bits[:-back]).sum(1)
            apart = (tree[back:] == tree[:-back]) & (group[back:] != group[:-back])
            share = np.where(apart, common / either, 0)
            better = np.flatnonzero(share > like[back:]) + back
            like[better], best[better] = share[better - back], better - back
        a = np.flatnonzero(best >= 0)
        a = a[self._possible(0, a, best[a])]
        return a, best[a]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of the leaves that may be similar, in pairs of one tree."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][5]))
        stack = [(top, roots, roots)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            keep = self._possible(level, a, b)
            a, b = a[keep], b[keep]
            if not level:
                yield a[a != b], b[a != b]
                continue
            starts, stops = self.children[level - 1]
            wide, high = stops[a] - starts[a], stops[b] - starts[b]
            each = wide * high
            pair = np.repeat(np.arange(len(a)), each)
            k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            left, right = starts[a][pair] + k // high[pair], starts[b][pair] + k % high[pair]
            once = (a[pair] != b[pair]) | (left <= right)
            stack.append((level - 1, left[once], right[once]))


def _candidates(shared: DataFrame, neighbours: bool) -> DataFrame:
    """Pairs of nodes (a < b) from different groups that may be similar.

    With ``neighbours``, only the likeliest partner of each row in order of size.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tree", "n_shingles", "node"], ignore_index=True)
        bitmap = np.frombuffer(b"".join(rows["bitmap"]), np.uint64).reshape(len(rows), -1)
        tree, size, group, node = (rows[c].to_numpy() for c in ("tree", "n_shingles", "grouped", "node"))
        forest = SignatureTree(tree, size, bitmap, group)
        found = [forest.neighbours()] if neighbours else forest.pairs()
        parts = [np.column_stack([node[a], node[b]]) for a, b in found]
        both = np.sort(np.concatenate([np.zeros((0, 2), np.int64), *parts]), axis=1)
        return pd.DataFrame(both, columns=["a", "b"]).drop_duplicates()

    return shared.groupBy("block").applyInPandas(search, "a long, b long").filter("a <> b").distinct()


def _trees(sets: DataFrame) -> DataFrame:
    """Rows (tree, block, node, n_shingles, bitmap) of nodes that share a low hash.

    A hash that many nodes share gets one tree for each pair of its parts.  Similar
    nodes share most of their low hashes, so of trees with the same nodes one is
    kept, and trees with the same least node lie in ``SPREAD`` blocks, each of which
    passes on a pair once.
    """
    keys = sets.select("node", "lowest").dropDuplicates(["node"]).select("node", F.explode("lowest").alias("key"))
    often = keys.groupBy("key").count().filter("count > 1")
    parts = F.ceil(F.col("count") / TREE_ROWS).cast("int")
    part = F.pmod(F.hash("node"), F.col("parts"))
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    keys = (
        keys.join(often, "key")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", other)
        .withColumn("both", F.xxhash64(F.least("part", "other"), F.greatest("part", "other")))
        .select(F.xxhash64("key", "both").alias("tree"), "both", "node")
    )
    keys = batches.saved(keys, "shared-hashes")
    members = [F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("members"), F.count("*").alias("n")]
    kept = (
        keys.groupBy("tree", "both").agg(*members).filter("n > 1")
        .groupBy("both", "least", "members", "n").agg(F.min("tree").alias("tree"))
    )
    kept = kept.select("tree", F.hash("both", "least", F.pmod("tree", F.lit(SPREAD))).alias("block"))
    keys = batches.saved(keys.drop("both").join(kept, "tree"), "tree-nodes")
    blocks = max(1, keys.count() // BLOCK_ROWS)
    bitmaps = sets.select("node", "n_shingles", "bitmap").dropDuplicates(["node"])
    return keys.join(bitmaps, "node").withColumn("block", F.pmod("block", F.lit(blocks)))


def _enough(common: Column) -> Column:
    """Whether sets of sizes size_a and size_b with so many common shingles are similar."""
    return (100 + PERCENT) * common >= PERCENT * (F.col("size_a") + F.col("size_b"))


def _beside(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the other columns of both nodes, named with _a and _b."""
    for side, rows in (("a", left), ("b", right)):
        names = [side if name == "node" else f"{name}_{side}" for name in rows.columns]
        pairs = pairs.join(rows.toDF(*names), side)
    return pairs


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar; the sets come from the texts once more."""
    pairs = batches.saved(pairs, "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = batches.saved(nodes.join(wanted, "node").select("doc_id", F.col("node").alias("wanted")), "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def sets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.pieces(rows, "text", TEXT_BYTES):
            value, starts = shingle_sets(batch.column("text"))
            columns = [batch.column("wanted"), pa.array(np.diff(starts)), _lists(value, starts)]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("wanted", "text")
    whole = texts.mapInArrow(sets, "node long, size long, hashes array<long>")
    both = _beside(pairs, whole, whole)
    return both.filter(_enough(F.size(F.array_intersect("hashes_a", "hashes_b")))).select("a", "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own included.
    """
    signed = batches.saved(signatures(docs), "signatures")
    full = signed.filter("n_shingles > 0 and doc_id is not null")
    nodes = batches.saved(full.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")
    trees = batches.saved(_trees(full), "trees")

    grouped, links = trees.withColumn("grouped", F.col("node")), None
    for neighbours in (True, True, False):
        found = batches.saved(_similar(_candidates(grouped, neighbours), nodes, docs), "links")
        links = found if links is None else links.unionByName(found)
        if neighbours:
            groups = components(links)
            if groups.count() <= BROADCAST_ROWS:
                groups = F.broadcast(groups)
            grouped = trees.join(groups, "node", "left").withColumn(
                "grouped", F.coalesce("component", "node")
            ).drop("component")
    # Rows that repeat a doc_id are one document, so the documents are linked, not the sets.
    of = nodes.select("node", F.col("doc_id").alias("document"))
    linked = (
        links.join(of.toDF("a", "x"), "a")
        .join(of.toDF("b", "y"), "b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    own = full.join(of, "node").select(F.col("doc_id").alias("a"), F.col("document").alias("b"))
    joined = components(linked.unionByName(own))
    return signed.join(joined, signed["doc_id"] == joined["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
