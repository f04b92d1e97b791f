"""Groups of texts whose sets of word n-grams overlap, found by partitioning the universe of n-grams.

Two sets are linked when their intersection is a given share of their union, so
a pair may differ in a number of items that grows with its size. Sizes are cut
into bands. Each band deals all items that exist into segments, so few that two
linked sets must agree in one of them, or nearly so: a segment is worth one
difference if sets are looked up under its exact contents, and two if they are
also looked up under its contents without any one item. What is cheapest depends
on the band; short texts have small segments, which many texts would share.

Sets that meet are compared by a sketch first, the parity of their items in many
small cells. Each item that only one of the two has changes one cell, so the
cells that differ never exceed the items that do, and no link is lost. Pairs that
pass are verified on their whole sets. A group of copies is joined by as many
pairs as it has members: only where groups stay apart are all their pairs tried.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import small_side
from sluice.llm.components import smallest_reachable

#: Sets of a bucket that are compared in one go. Larger buckets are cut into blocks.
BLOCK = 2048
#: Words whose hashes a task remembers.
REMEMBERED_WORDS = 100_000
#: Cells of the largest sketches.
MOST_CELLS = 1 << 14
#: Up to so many documents are looked up without moving the other texts.
BROADCAST_ROWS = 1_000_000
#: What a band's segments are chosen by: its texts in a very large corpus, and the share of
#: items that any two of them have in common. One more lookup costs as much as one more companion.
TEXTS, COMMON = 1e8, 0.1

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Odd constants that spread small numbers over 64 bits.
_ODD, _OTHER_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """64-bit hashes of words, each computed once as long as there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of so many words; of the whole text if it has fewer."""
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(each))
    mixed = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i:len(each) - size + 1 + i]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


class Bands:
    """Size bands, and how each deals items into segments, for links at ``percent`` of the union."""

    def __init__(self, percent: int, largest: int = 1 << 32):
        self.percent, self.lows = percent, []
        # Below the first size, linked sets are equal.
        low = -(-percent // (100 - percent)) if percent < 100 else largest
        while low < largest:
            self.lows.append(low)
            low = low * 100 // percent + 1
        self.plans = [self.plan(low) for low in self.lows]

    def plan(self, low: int) -> tuple[int, int]:
        """Number of segments, and how many of them are also looked up without one of their items."""
        largest = low * 100 // self.percent
        differ = largest * (100 - self.percent) // self.percent

        def cost(near: int) -> float:
            segments = differ + 1 - near
            items = low / segments
            exact = (segments - near) * (1 + TEXTS * COMMON ** items)
            return exact + near * (1 + items) * (1 + TEXTS * COMMON ** (items - 1))

        near = min(range((differ + 1) // 2 + 1), key=cost) if differ < 1000 else 0
        return differ + 1 - near, near

    def most_differing(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many items linked sets of these sizes differ in at most; below zero if no such sets can link."""
        small, large = np.minimum(one, other), np.maximum(one, other)
        return np.where(100 * small >= self.percent * large, (one + other) * (100 - self.percent) // (100 + self.percent), -1)

    def keys(self, items: np.ndarray) -> np.ndarray:
        """All that a set is looked up under: in its own band and, as the larger set of a pair, the one below."""
        own, found = int(np.searchsorted(self.lows, len(items), "right")) - 1, []
        for band in (own, own - 1):
            if band < 0:
                continue
            segments, near = self.plans[band]
            at = (items % np.uint64(segments)).astype(np.int64)
            tags = (np.uint64(band << 32) + np.arange(1, segments + 1, dtype=np.uint64)) * _OTHER_ODD
            np.add.at(tags, at, items)
            found += [tags, tags[at[at < near]] - items[at < near]]
        return np.concatenate([np.zeros(0, np.uint64), *found])


def parities(items: np.ndarray) -> bytes:
    """For each cell, whether it holds an odd number of the set's items. Cells are a power of two, two or more for each item."""
    cells = min(max(256, 1 << int(2 * len(items)).bit_length()), MOST_CELLS)
    # Other bits than those that choose the segment.
    counts = np.bincount((items >> np.uint64(20)).astype(np.int64) & (cells - 1), minlength=cells)
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def _common_width(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words. Longer ones are folded: half the cells, each for two."""
    width = min(map(len, sketches)) // 8
    rows = [np.frombuffer(s, np.uint64) for s in sketches]
    return np.stack([np.bitwise_xor.reduce(r.reshape(-1, width)) for r in rows])


def connecting_pairs(bands: Bands, ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """As few pairs as connect all sets that may be linked, directly or by others of them."""
    rest, pairs = np.arange(len(ids)), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            differ = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(1, dtype=np.int64)
            near = differ <= bands.most_differing(sizes[rest], sizes[i])
            found = rest[near]
            pairs.extend((int(ids[i]), int(ids[j])) for j in found)
            reached.extend(found)
            rest = rest[~near]
    return pairs


def separate_pairs(bands: Bands, ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, groups: np.ndarray) -> list[tuple[int, int]]:
    """All pairs of different groups that may be linked."""
    pairs = []
    for i in range(len(ids) - 1):
        rest = i + 1 + np.flatnonzero(groups[i + 1:] != groups[i])
        differ = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(1, dtype=np.int64)
        pairs.extend((int(ids[i]), int(ids[j])) for j in rest[differ <= bands.most_differing(sizes[rest], sizes[i])])
    return pairs


@cache
def _bands(percent: int) -> Bands:
    return Bands(percent)


def _pairs_of(members: DataFrame, percent: int, apart: bool) -> DataFrame:
    """Pairs (a, b) to verify, from column ``members`` of sets that share a key."""
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def found(buckets: pa.Array) -> pa.Array:
        bands, bounds, rows = _bands(percent), [0], []
        for bucket in buckets:
            sets = bucket.values
            ids, sizes, groups = (sets.field(c).to_numpy() for c in ("id", "n", "group"))
            sketches = _common_width(sets.field("sketch").to_pylist())
            rows += (separate_pairs(bands, ids, sizes, sketches, groups) if apart
                     else connecting_pairs(bands, ids, sizes, sketches))
            bounds.append(len(rows))
        a, b = (pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([a, b], names=["a", "b"]))

    return members.select(F.explode(found("members")).alias("p")).select(
        F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b")).distinct()


def _row_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id.cast("string"), text)


def _items_of(docs: DataFrame, sets: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """The whole item set of each of ``sets``, read again from the document that stands for it (``row``)."""
    @F.arrow_udf("array<bigint>")
    def items(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t, words).view(np.int64) for t in texts.to_pylist()], pa.list_(pa.int64()))

    own = docs.select(F.col(text).alias("text"), _row_key(F.col(doc_id), F.col(text)).alias("row"))
    met = own.join(small_side(sets, BROADCAST_ROWS), "row")
    return met.select("id", items("text").alias("items"))


def _verified(pairs: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have ``percent`` of their union in common."""
    both = pairs.join(items.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(
        items.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y")).cast("bigint")
    return both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("sum")).filter(
        F.col("shared") * 100 >= (F.col("sum") - F.col("shared")) * percent).select("a", "b")


def _buckets(met: DataFrame, sets: DataFrame, apart: bool) -> DataFrame:
    """Lists of the sets that share a key, each list once however many keys its sets share.

    Large keys are cut into blocks; where all pairs count, each two blocks of a
    key also meet in a list. So no list holds more than two blocks.
    """
    count = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id", "key"), count).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
        F.least(i, block).alias("i"), F.greatest(i, block).alias("j"))) if apart else F.array(
        F.struct(block.alias("i"), block.alias("j")))
    lists = met.withColumn("tile", F.explode(tiles)).groupBy("key", "tile").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).filter(F.size("ids") > 1).select("ids").distinct()
    return lists.select(F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("id")).join(sets, "id").groupBy(
        "bucket").agg(F.collect_list(F.struct("id", "n", "sketch", "group")).alias("members"))


def overlap_groups(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, percent: int = 90,
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id of its group.

    A text's set holds its distinct runs of ``shingle_words`` words, without
    regard to the case of A-Z; a shorter text is one item. Groups are the
    connected components of the link "the intersection is at least ``percent`` of
    the union". Texts without words, nulls among them, have no items and are
    groups of their own. Repeated rows stay repeated. A null id names a group
    only if the group has no other. Sets are told apart by 64-bit hashes.
    """
    @F.arrow_udf("struct<n: bigint, id: bigint, keys: array<bigint>, sketch: binary>")
    def summary(texts: pa.Array) -> pa.Array:
        bands, found = _bands(percent), [shingles(t, shingle_words) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([
            pa.array([len(s) for s in found], pa.int64()),
            pa.array(np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64)),
            pa.array([bands.keys(s).view(np.int64) for s in found], pa.list_(pa.int64())),
            pa.array([parities(s) for s in found], pa.binary())], names=["n", "id", "keys", "sketch"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), _row_key(F.col(doc_id), F.col(text)).alias("row"),
                       summary(F.col(text)).alias("s")).select("doc_id", "row", "s.*").checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row")).alias("first")
    classes = rows.filter("n > 0").groupBy("id").agg(first)

    keyed = rows.filter(F.size("keys") > 0).dropDuplicates(["id"]).select("id", F.explode("keys").alias("key"))
    shared = keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).filter("size > 1")
    met = shared.checkpoint()
    stand_ins = classes.join(met.select("id").distinct(), "id").select("id", "first.row").checkpoint()
    sketches = rows.select("id", "n", "sketch").join(stand_ins, "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    items = _items_of(docs, stand_ins, doc_id, text, shingle_words).checkpoint()

    single = sketches.withColumn("group", F.col("id"))
    links = _verified(_pairs_of(_buckets(met, single, False), percent, False), items, percent).checkpoint()
    roots = smallest_reachable(links).withColumnRenamed("node", "id")
    # Where all sets of a key have found together, there is nothing more to learn from it.
    grouped = sketches.join(roots, "id", "left").withColumn("group", F.coalesce("root", "id")).drop("root")
    mixed = met.join(grouped.select("id", "group"), "id").groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("key")
    more = _verified(_pairs_of(_buckets(met.join(mixed, "key"), grouped, True), percent, True), items, percent).checkpoint()
    if not more.isEmpty():
        roots = smallest_reachable(links.union(more)).withColumnRenamed("node", "id")

    rooted = classes.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    names = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("id", "root").join(names, "root").select("id", F.col("first.doc_id").alias("group_id"))
    own = F.when(F.col("n") > 0, F.col("id"))
    return rows.withColumn("id", own).join(named, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group_id")).otherwise(F.col("doc_id")).alias("component_id"))
