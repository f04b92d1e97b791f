"""SimHash near-duplicates by covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint. Two fingerprints link when they differ
in at most ``max_bits`` bits. Instead of comparing all of them, each is looked
up under ``2 ** (max_bits + 1) - 1`` bit masks. The masks come from a linear
code: give each bit position a non-zero vector of ``max_bits + 1`` bits, and
let mask ``v`` keep the positions whose vector has an odd overlap with ``v``.
Any ``max_bits`` positions span too little to leave no ``v`` orthogonal to all
of them, so for every pair within the radius some mask hides all the bits in
which the two differ: that pair always meets in a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import free_name
from sluice.llm.components import smallest_reachable

SEED = 42
#: Buckets up to this size are compared inside one task; larger ones go by shared neighbours.
BUCKET_LIMIT = 2048

_WORDS = regex.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: For each byte value, its eight bits, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Bitwise majority of the shingles' XXH64 values; zero for a text without words."""
    # A-Z and the white space are single bytes in UTF-8, so the work can stay on bytes.
    words = _WORDS.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    ends = ends.tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    per_byte = np.bincount(values.ravel(), minlength=2048).reshape(8, 256)
    ones = (per_byte @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The 64-bit fingerprint of each whole text, as a bigint."""
    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks of which, for any ``max_bits`` positions, one has them all unset."""
    codes = range(1, 2 ** (max_bits + 1))
    position = [codes[i % len(codes)] for i in range(64)]
    return [sum(1 << i for i, c in enumerate(position) if (c & v).bit_count() % 2) for v in codes]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bucket_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members exactly as all pairs within the radius would."""
    rest, links = np.sort(members), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count((rest ^ reached.pop()).view(np.uint64)) <= max_bits
            reached.extend(found := rest[near])
            links.extend((int(x), int(root)) for x in found)
            rest = rest[~near]
    return links


def shared_buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every (fp, mask, key) whose bucket (mask, key) holds other fingerprints too, with its ``size``."""
    masks = F.lit([signed(m) for m in covering_masks(max_bits)])
    keys = prints.select("fp", F.posexplode(masks).alias("mask", "bits")).select(
        "fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    shared = keys.groupBy("mask", "key").agg(F.count("*").alias("size")).filter("size > 1")
    # Spark's size estimate leaves out that each fingerprint has many keys, and would broadcast them all.
    return keys.hint("merge").join(shared, ["mask", "key"])


def fingerprint_links(prints: DataFrame, max_bits: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) between the distinct values of bigint column ``fp``.

    They join the same groups as all pairs within ``max_bits`` bits do. Buckets
    of one fingerprint are dropped by a count first. Fingerprints of buckets
    over the limit emit every value within half the radius instead, and those
    that share such a value link: two of them are within the radius exactly if
    they do, so the work grows with the rows and not with their pairs.
    """
    met = shared_buckets(prints, max_bits).checkpoint()

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def linked(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in bucket_links(np.asarray(m), max_bits)]
                          for m in buckets])

    small = met.filter(F.col("size") <= bucket_limit).groupBy("mask", "key").agg(
        F.collect_list("fp").alias("members"))
    near = small.select(F.explode(linked("members")).alias("l")).select("l.a", "l.b")

    # Two values within the radius have a point that is half the radius from one, the rest from the other.
    half, flips = max_bits // 2, {0}
    for _ in range(max_bits - half):
        flips |= {f ^ (1 << i) for f in flips for i in range(64)}
    crowded = met.filter(F.col("size") > bucket_limit).select("fp").distinct()
    points = crowded.select("fp", F.explode(F.lit([signed(f) for f in sorted(flips)])).alias("flip")).select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), "fp",
        F.when(F.bit_count("flip") <= half, F.col("fp")).alias("close"))
    # A point has at most len(flips) values around it, which bounds the list.
    around = points.groupBy("point").agg(F.collect_list("fp").alias("members"), F.min("close").alias("b"))
    by_point = around.select(F.explode("members").alias("a"), "b").filter("a != b")
    return near.union(by_point).distinct()


def near_duplicate_groups(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
    shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """One row per document: doc_id, fp (bigint) and the group's smallest doc_id.

    Groups are the connected components of the link "at most ``max_bits``
    differing bits"; a document without links is a group of its own. Null and
    empty texts have fingerprint zero and link like any other. Repeated rows
    stay repeated. A null id is never the smallest unless its group has no other.
    """
    rows, classes, _ = _grouped(docs, doc_id, text, shingle_words, max_bits)
    return rows.hint("merge").join(classes, "fp").select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each_group(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
    shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; all columns stay.

    Of rows that repeat with that id and text one stays, and of different texts
    under that id the one with the smallest hash. Null ids come last.
    """
    _, _, groups = _grouped(docs, doc_id, text, shingle_words, max_bits)
    own, own_text = free_name(docs, "own_id"), free_name(docs, "own_text")
    keyed = docs.withColumns({own: _id_key(F.col(doc_id)), own_text: _text_key(F.col(text))})
    kept = groups.select(_id_key(F.col("first.doc_id")).alias(own), F.col("first.text").alias(own_text))
    return keyed.join(kept, [own, own_text], "left_semi").dropDuplicates([own, own_text]).drop(own, own_text)


def _id_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("string"), F.lit(""))


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _grouped(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with their fingerprint; fingerprints and groups with their first document."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), _text_key(F.col(text)).alias("text"),
                       fingerprint(F.col(text), shingle_words).alias("fp")).checkpoint()
    classes = rows.groupBy("fp").agg(
        F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text")).alias("first"))
    roots = smallest_reachable(fingerprint_links(classes, max_bits)).withColumnsRenamed({"node": "fp"})
    # All of these tables grow with the documents, so none is broadcast.
    rooted = classes.hint("merge").join(roots, "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rows, rooted.select("fp", "root").hint("merge").join(groups, "root"), groups
