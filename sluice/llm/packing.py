"""Documents as token ids, packed into full training sequences.

Texts are encoded and cut into segments of at most one sequence; a document
that is longer continues in further segments, so no token is lost. Segments are
packed best-fit-decreasing: from the longest to the shortest, each goes to the
open sequence that it fills best. A segment tree over the free places finds that
sequence in time that grows with the logarithm of the sequence length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the stretches that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}")
#: Tokens that are packed together, but for a partition's last.
PACKED_TOKENS = 1_000_000
#: Most tokens in one matrix of more than one sequence. Writers hold a hundred rows and more, so a row has to be small.
MATRIX_TOKENS = 1 << 16

PACKED = ("sequences int, length int, ids binary, positions binary, "
          "segment_ends array<int>, doc_ids array<bigint>, doc_offsets array<bigint>")


class FreePlaces:
    """Open sequences by their number of free places."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, free: int) -> None:
        if free:
            self.open[free].append(sequence)
            self._add(free, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """The sequence with the fewest free places, but ``least`` at least, and their number."""
        node = self.leaves + least
        while not self.counts[node]:
            while node & 1:  # a right child: what follows lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        free = node - self.leaves
        self._add(free, -1)
        return self.open[free].pop(), free


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Numbers of the segments in each sequence, best-fit-decreasing."""
    sequences, places = [], FreePlaces(length)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        number, free = places.take(sizes[i]) or (len(sequences), length)
        if number == len(sequences):
            sequences.append([])
        sequences[number].append(i)
        places.put(number, free - sizes[i])
    return sequences


def packed_matrices(segments: list[tuple[int | None, int, np.ndarray]], length: int, filler: int) -> Iterator[tuple]:
    """Segments (document, offset in it, ids) packed together, as the fields of ``PACKED`` for each matrix."""
    sequences, most = pack([len(s[2]) for s in segments], length), max(1, MATRIX_TOKENS // length)
    for start in range(0, len(sequences), most):
        yield matrix_of(segments, sequences[start:start + most], length, filler)


def matrix_of(segments: list[tuple[int | None, int, np.ndarray]], sequences: list[list[int]], length: int, filler: int) -> tuple:
    """The fields of ``PACKED`` for sequences, each given as the numbers of its segments."""
    ids = np.full((len(sequences), length), filler, "<i4")
    positions = np.zeros((len(sequences), length), "<i4")
    ends, docs, offsets = [], [], []
    for row, members in enumerate(sequences):
        at = 0
        for doc, offset, own in (segments[i] for i in members):
            ids[row, at:at + len(own)] = own
            positions[row, at:at + len(own)] = np.arange(len(own))
            at += len(own)
            ends.append(row * length + at)
            docs.append(doc)
            offsets.append(offset)
        if at < length:  # what is left over is a segment of no document
            positions[row, at:] = np.arange(length - at)
            ends.append((row + 1) * length)
            docs.append(None)
            offsets.append(None)
    return len(sequences), length, ids.tobytes(), positions.tobytes(), ends, docs, offsets


@cache
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packed", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text of any kind.

    The pattern that cuts a text into pieces can't take in very long white space.
    Such a run is one piece by itself, but for a last character that a word
    follows, so it is encoded as one without the pattern.
    """
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def pack_documents(
    docs: DataFrame, ranks_file: str, *, doc_id: str = "doc_id", text: str = "text", length: int = 2048,
) -> DataFrame:
    """Matrices of packed token ids, each row of the result holding one.

    ``ids`` and ``positions`` are little-endian 32-bit matrices of ``sequences``
    rows and ``length`` columns. ``segment_ends`` are the cumulative segment
    lengths over the matrix read row by row; positions start from 0 in each
    segment. ``doc_ids`` and ``doc_offsets`` say which document a segment
    belongs to and at which of its tokens it begins; both are null for the
    filling at a sequence's end. Every document ends with the token that follows
    the vocabulary, so null and empty texts have that token alone. Repeated rows
    are packed as often as they occur.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks)
        end = encoding.n_vocab
        waiting, tokens = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()),
                     pa.list_(pa.int64()), pa.list_(pa.int64())]
            for fields in packed_matrices(waiting, length, end):
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(fields, types)],
                                                 names=[f.split()[0] for f in PACKED.split(", ")])

        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.append(token_ids(encoding, value.as_py() or ""), end)
                for start in range(0, len(own), length):
                    waiting.append((doc, start, own[start:start + length]))
                    tokens += len(waiting[-1][2])
                    if tokens >= PACKED_TOKENS:
                        yield from packed()
                        waiting, tokens = [], 0
        if waiting:
            yield from packed()

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(run, PACKED)


def matrices(row) -> tuple[np.ndarray, np.ndarray]:
    """Ids and positions of a result row as arrays of (sequences, length)."""
    shape = row["sequences"], row["length"]
    return np.frombuffer(row["ids"], "<i4").reshape(shape), np.frombuffer(row["positions"], "<i4").reshape(shape)


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
