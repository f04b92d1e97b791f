"""Find benchmark passages in documents, also when a few characters differ.

Texts are compared by their letters and digits alone, so case, spacing and
punctuation don't matter. Each benchmark item is cut into overlapping passages
of ``PASSAGE`` characters. A passage of m characters that occurs with at most
k edits still shares at least ``m + 1 - q * (k + 1)`` of its q-grams with the
document (the q-gram lemma), and they lie on diagonals, document position less
passage position, at most k apart. So the shared q-grams are counted per
passage in overlapping bands of diagonals, regions that reach the bound are
kept, and a banded alignment decides each of them.

In an item of up to two passages one changed word can lie in all passages. Such
items are also searched for as a whole, and may differ by one stretch of up to a
tenth of their letters, ``WORD`` at most. A stretch of k letters spoils no more
than ``k + q - 1`` q-grams.

Items too short for a q-gram must occur exactly, as whole words.

The benchmark is a stated query set: it is cut into blocks of bounded size, and
every document is searched for every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import free_name, slices_of

GRAM = 10
PASSAGE = 64
#: Letters from the start of one passage to the next.
STEP = 8
#: Items with fewer letters and digits than this must occur exactly.
SHORTEST = 32
#: Letters of the one changed word that a whole item may differ by at most, and their share of the item.
WORD = 8
WORD_SHARE = 0.1
#: Share of a passage's characters that may differ.
EDIT_SHARE = 0.05
#: Passages that one block of the benchmark holds at most (about 20 MB of q-grams).
BLOCK_PASSAGES = 20_000
#: Characters of documents whose q-grams are hashed at once.
RUN_CHARS = 1_000_000
#: Shared q-grams that are counted at once (about 100 MB); texts with more are searched in pieces.
RUN_SHARED = 1_500_000
#: Regions that are aligned at once.
RUN_REGIONS = 1024
_FILTER_BITS = 22
_FACTOR = 0x9E3779B97F4A7C15


@cache
def _folded() -> np.ndarray:
    """For each code point of the basic plane: its lower-case form, or 0 if no letter or digit."""
    table = np.zeros(0x10000, np.uint32)
    for code in range(0x10000):
        char = chr(code)
        if char.isalnum():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits of a text as code points, and their places in it."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    low = np.where(codes < 0x10000, _folded()[np.minimum(codes, 0xFFFF)], codes)
    places = np.flatnonzero(low)
    return low[places], places


def gram_hashes(codes: np.ndarray, length: int = GRAM) -> np.ndarray:
    """Hash of the q-gram at every position, built up by doubling its length."""
    out, done, left = None, 0, length
    part, size = codes.astype(np.uint64) + np.uint64(1), 1
    while left:
        if left & 1:
            if out is None:
                out, done = part, size
            else:
                n = len(part) - done
                out, done = out[:n] + part[done:done + n] * _power(done), done + size
        left >>= 1
        if left:
            part = part[:-size] + part[size:] * _power(size)
            size *= 2
    return out


@cache
def _power(n: int) -> np.uint64:
    return np.uint64(pow(_FACTOR, n, 1 << 64))


@dataclass
class Block:
    """Passages of some benchmark items, and where each q-gram occurs in them."""

    items: np.ndarray      # items, and for each the passage it has; a passage may have several
    holders: np.ndarray
    passages: np.ndarray   # (passages, longest) code points, padded with zeros
    lengths: np.ndarray
    budgets: np.ndarray    # edits that a passage may differ by
    needed: np.ndarray     # q-grams that it then still shares
    grams: np.ndarray      # sorted hashes
    owners: np.ndarray     # passage of each hash
    offsets: np.ndarray    # its position there
    present: np.ndarray    # bitmap over the hashes' upper bits
    whole: bool            # whether edits must stand side by side

    @classmethod
    def of(cls, items: list[int], passages: list[np.ndarray], holders: list[int] | None = None, whole: bool = False) -> Block:
        lengths = np.array([len(p) for p in passages])
        padded = np.zeros((len(passages), lengths.max()), np.uint32)
        for row, p in zip(padded, passages):
            row[:len(p)] = p
        share = (lengths * (WORD_SHARE if whole else EDIT_SHARE)).astype(np.int64)
        budgets = np.where(lengths < SHORTEST, 0, np.minimum(share, WORD))
        spoilt = budgets + GRAM - 1 if whole else budgets * GRAM
        needed = lengths + 1 - GRAM - spoilt
        hashes = [gram_hashes(p) for p in passages]
        owners = np.repeat(np.arange(len(passages)), [len(h) for h in hashes])
        offsets = np.concatenate([np.arange(len(h)) for h in hashes])
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[grams >> np.uint64(64 - _FILTER_BITS)] = True
        holders = np.arange(len(items)) if holders is None else np.array(holders)
        return cls(np.array(items), holders, padded, lengths, budgets, needed,
                   grams[order], owners[order], offsets[order], present, whole)


def item_passages(codes: np.ndarray) -> list[np.ndarray]:
    """Passages that cover an item, one every few letters; none if it has no q-gram."""
    if len(codes) < GRAM:
        return []
    starts = [*range(0, max(1, len(codes) - PASSAGE), STEP), max(0, len(codes) - PASSAGE)]
    return [codes[s:s + PASSAGE] for s in dict.fromkeys(starts)]


def whole_item(codes: np.ndarray) -> list[np.ndarray]:
    """The item itself if a changed word can lie in all of its passages."""
    return [codes] if SHORTEST <= len(codes) < 2 * PASSAGE + WORD + STEP else []


def benchmark_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Block]:
    """The benchmark in blocks of bounded size; a passage is searched for once and keeps all its items."""
    for whole, parts in ((False, item_passages), (True, whole_item)):
        ids, holders, passages = [], [], {}
        for row in items.select(item_id, text).orderBy(item_id, text).toLocalIterator():
            for p in parts(letters(row[1])[0]):
                holders.append(passages.setdefault(p.tobytes(), (len(passages), p))[0])
                ids.append(row[0] if row[0] is not None else -1)
            if len(ids) >= BLOCK_PASSAGES:
                yield Block.of(ids, [p for _, p in passages.values()], holders, whole)
                ids, holders, passages = [], [], {}
        if ids:
            yield Block.of(ids, [p for _, p in passages.values()], holders, whole)


def shared_grams(block: Block, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the text's q-grams that the block has too, where they start in its list, and how often they occur."""
    hashes = gram_hashes(codes)
    at = np.flatnonzero(block.present[hashes >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(block.grams, hashes[at], "left")
    return at, low, np.searchsorted(block.grams, hashes[at], "right") - low


def candidate_regions(block: Block, passages: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages and first diagonals of the bands that reach the lemma's bound."""
    width = int(block.budgets.max()) + 1
    longest = block.passages.shape[1]
    shifted = diagonals + longest  # never negative
    span = int(shifted.max()) // width + 2
    # Bands are two widths wide and start one width apart: any region fits into one of them.
    band = np.concatenate([shifted // width, shifted // width + 1])
    known = np.unique(passages) if len(block.lengths) > 1 else np.zeros(1, np.int64)
    keys = np.tile(np.searchsorted(known, passages), 2) * span + band
    if len(known) * span < len(keys):  # repetitive text: many q-grams in each band
        counts = np.bincount(keys)
        keys = np.flatnonzero(counts)
        counts = counts[keys]
    else:
        keys, counts = np.unique(keys, return_counts=True)
    owners = known[keys // span]
    good = counts >= block.needed[owners]
    return owners[good], (keys[good] % span - 1) * width - longest


def edits_of(block: Block, codes: np.ndarray, owners: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Edits between each passage and the text around its band.

    Repetitive text gives many regions that read the same; each is aligned once.
    """
    longest, spare = block.passages.shape[1], int(block.budgets.max())
    band = 2 * (spare + 1) + 2 * spare
    edge = np.zeros(longest + band, np.uint32)
    text = np.concatenate([edge, codes, edge])
    base = firsts - spare + longest + band
    back = slice(None)
    if len(owners) > RUN_REGIONS:
        read = gram_hashes(text, longest + band)[base] * _power(1) + owners.astype(np.uint64)
        _, own, back = np.unique(read, return_index=True, return_inverse=True)
        owners, base = owners[own], base[own]
    verify = changed_stretch if block.whole else aligned
    edits = [verify(block, text, band, owners[i:i + RUN_REGIONS], base[i:i + RUN_REGIONS])
             for i in range(0, len(owners), RUN_REGIONS)]
    return np.concatenate(edits)[back] if edits else np.empty(0, np.int64)


def aligned(block: Block, text: np.ndarray, band: int, owners: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each passage into some stretch of the text around its band.

    The table of edit distances is filled for all regions together, and only on
    the diagonals of the band and as many beside it as edits are allowed.
    """
    longest = block.passages.shape[1]
    costs = np.zeros((len(owners), band + 2), np.int32)  # a stretch may start on any diagonal
    costs[:, [0, -1]] = longest
    result = np.full(len(owners), longest)
    columns = np.arange(band)
    for row in range(int(block.lengths[owners].max())):
        differs = text[(base + row)[:, None] + columns] != block.passages[owners, row, None]
        level = np.minimum(costs[:, 1:-1] + differs, costs[:, 2:] + 1)
        # Characters that only the text has: each costs one and moves one diagonal on.
        level = np.minimum.accumulate(level - columns, axis=1) + columns
        costs[:, 1:-1] = level
        ends = block.lengths[owners] == row + 1
        result[ends] = level[ends].min(axis=1)
    return result


def changed_stretch(block: Block, text: np.ndarray, band: int, owners: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Letters of the one stretch in which each passage differs from the text around its band.

    The text agrees with the passage's head on one diagonal and with its tail on
    the same or another. What lies between them is the stretch, measured in the
    passage or in the text, whichever has more.
    """
    longest = block.passages.shape[1]
    diagonals = np.arange(band)
    places = base[:, None, None] + diagonals[:, None] + np.arange(longest)
    lengths = block.lengths[owners, None]
    differs = (text[places] != block.passages[owners, None]) & (np.arange(longest) < lengths[..., None])
    some = differs.any(axis=2)
    head = np.where(some, differs.argmax(axis=2), lengths)
    tail = np.where(some, longest - differs[..., ::-1].argmax(axis=2), 0)
    shift = diagonals - diagonals[:, None]  # from the head's diagonal to the tail's
    between = np.maximum(tail[:, None, :] - head[:, :, None], np.maximum(0, -shift))
    return (between + np.maximum(0, shift)).min(axis=(1, 2))


def search(block: Block, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages found in a text, the diagonal of each and its edits.

    A text with very many q-grams, or very many shared ones, is searched in two
    halves that overlap by more than a passage; what lies in both is found twice.
    """
    none = np.empty(0, np.int64)
    if len(codes) < GRAM:
        return none, none, none
    overlap = block.passages.shape[1] + 4 * (int(block.budgets.max()) + 1)
    divisible = len(codes) > 4 * overlap
    at, low, n = shared_grams(block, codes) if len(codes) <= 2 * RUN_CHARS or not divisible else (none, none, none)
    if divisible and (len(codes) > 2 * RUN_CHARS or n.sum() > RUN_SHARED):
        half = len(codes) // 2
        left, right = search(block, codes[:half + overlap]), search(block, codes[half:])
        return tuple(np.concatenate(x) for x in zip(left, (right[0], right[1] + half, right[2])))
    if not len(at):
        return none, none, none
    hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    if not len(hit):
        return none, none, none
    owners, firsts = candidate_regions(block, block.owners[hit], np.repeat(at, n) - block.offsets[hit])
    edits = edits_of(block, codes, owners, firsts)
    good = edits <= block.budgets[owners]
    return owners[good], firsts[good], edits[good]


def short_items(items: DataFrame, item_id: str, text: str) -> Iterator[dict[bytes, list[int]]]:
    """The letters of all items too short for a q-gram, with their ids, in tables of bounded size."""
    found, size = {}, 0
    for row in items.select(item_id, text).orderBy(item_id, text).toLocalIterator():
        codes, _ = letters(row[1])
        if 0 < len(codes) < GRAM:
            found.setdefault(codes.tobytes(), []).append(row[0] if row[0] is not None else -1)
            size += 1
        if size >= BLOCK_PASSAGES:
            yield found
            found, size = {}, 0
    if found:
        yield found


def short_leaks_in(short: dict[bytes, list[int]], texts: list[str | None]) -> Iterator[tuple[int, ...]]:
    """As :func:`leaks_in`, for short items that stand in a text as whole words."""
    by_length: dict[int, list[np.ndarray]] = {}
    for key in short:
        codes = np.frombuffer(key, np.uint32)
        by_length.setdefault(len(codes), []).append(gram_hashes(codes, len(codes)))
    for number, text in enumerate(texts):
        codes, places = letters(text)
        parted = np.diff(places, prepend=-2, append=len(text or "") + 1) > 1  # before each letter, and at the end
        spans: dict[int, tuple[int, int]] = {}
        for length, known in by_length.items():
            if len(codes) < length:
                continue
            here = np.isin(gram_hashes(codes, length), np.concatenate(known))
            for at in np.flatnonzero(here & parted[:-length] & parted[length:]):
                for item in short.get(codes[at:at + length].tobytes(), ()):
                    spans[item] = (spans.get(item, (int(places[at]),))[0], int(places[at + length - 1]))
        for item, (first, last) in spans.items():
            yield number, item, 1, 0, first, last


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    Columns: doc_id and item_id (bigint), ``passages`` found at least, ``edits``
    of the best one, and the range ``first_char`` to ``last_char`` (from 0) in
    the document's text that the passages lie in, a few letters around included. Documents without a passage
    have no row. Null and empty texts hold nothing. Items that share a passage
    are all reported. Items under ``GRAM`` letters count where they stand as whole
    words; those without a letter or digit never do. Items with a null id are
    reported as -1. Repeated documents give one row.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], _FOUND)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    for block in benchmark_blocks(items, item_id, item_text):
        found = found.union(rows.mapInArrow(_searcher(spark.sparkContext.broadcast(block), leaks_in), _FOUND))
    for short in short_items(items, item_id, item_text):
        found = found.union(rows.mapInArrow(_searcher(spark.sparkContext.broadcast(short), short_leaks_in), _FOUND))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("passages").alias("passages"), F.min("edits").alias("edits"),
        F.min("first_char").alias("first_char"), F.max("last_char").alias("last_char"))


_FOUND = "doc_id bigint, item_id bigint, passages bigint, edits bigint, first_char bigint, last_char bigint"


def _searcher(shared: Broadcast, find: Callable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(ids[i], *found) for i, *found in find(shared.value, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)],
                names=["doc_id", "item_id", "passages", "edits", "first_char", "last_char"])

    return run


def leaks_in(block: Block, texts: list[str | None]) -> Iterator[tuple[int, ...]]:
    """Number of the text, item, passages, fewest edits, first and last character of each leak."""
    gap = np.zeros(SHORTEST, np.uint32)  # longer than any edit budget, so no passage spans two texts
    for run in slices_of([len(t or "") for t in texts], RUN_CHARS):
        parts = [letters(t) for t in texts[run]]
        owners, firsts, edits = search(block, np.concatenate([x for codes, _ in parts for x in (codes, gap)]))
        if not len(owners):
            continue
        starts = np.cumsum([0, *(len(codes) + len(gap) for codes, _ in parts)])
        inside = np.searchsorted(starts, firsts + SHORTEST, "right") - 1
        # Each hit counts for every item that has the passage.
        order = np.argsort(block.holders, kind="stable")
        low, high = (np.searchsorted(block.holders[order], owners, side) for side in ("left", "right"))
        n = high - low
        items = block.items[order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]]
        owners, firsts, edits, inside = (np.repeat(x, n) for x in (owners, firsts, edits, inside))
        groups, members = np.unique(np.stack([inside, items]), axis=1, return_inverse=True)
        for k, (number, item) in enumerate(groups.T):
            own = members == k
            places, begin = parts[number][1], firsts[own] - starts[number]
            ends = begin + block.lengths[owners[own]] + 2 * block.budgets.max()  # the band's last diagonal
            yield (run.start + int(number), int(item), len(np.unique(owners[own])), int(edits[own].min()),
                   int(places[max(0, begin.min())]), int(places[min(len(places) - 1, ends.max())]))


def drop_leaking(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no passage of the benchmark; all columns stay.

    Documents with a null id are dropped only if one of them holds a passage.
    """
    leaks = benchmark_leaks(docs, items, doc_id=doc_id, **options).select("doc_id").distinct()
    own = free_name(docs, "leaking_id")
    leaks = leaks.withColumnsRenamed({"doc_id": own})
    return docs.join(leaks, docs[doc_id].eqNullSafe(leaks[own]), "left_anti")
