"""SentencePiece encoding that knows which bytes of the text each piece came from.

A model file carries a compiled character map, a trie of character sequences
and what they are replaced by. Normalisation takes the longest sequence that
fits at each place and records where in the text it stood. The normalised text
is cut into pieces by the library, and each piece is projected through that
record to the byte span of the original text that it stands for.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import slices_of

SPACE = "▁"
#: Words whose pieces a task remembers; as many that it used before them stay at hand.
REMEMBERED_WORDS = 100_000
#: Characters of text that are encoded and returned at once. A worker keeps the memory that this takes, about 100 MB.
RUN_CHARS = 500_000

#: Fields of the model file and of its normaliser settings.
PIECES, NORMALIZER = 1, 3
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
#: Settings that leave a text as it is, in the same format; appended, they replace the model's own.
_AS_IT_IS = b"\x12\x00\x18\x00\x20\x00"

_UNITS = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


def character_rules(compiled: bytes) -> dict[str, str]:
    """Every sequence of a compiled character map with its replacement.

    The map is a double-array trie over UTF-8 bytes: its size in bytes, its
    units of 32 bits, then the replacements, each ended by a zero byte.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
    texts = compiled[4 + size:]
    rules = {}

    def children(unit: int, at: int) -> int:
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    waiting = [(b"", children(units[0], 0))]
    while waiting:
        key, base = waiting.pop()
        for byte in range(1, 256):
            at = base ^ byte
            if at >= len(units) or units[at] & 0x800000FF != byte:
                continue
            below = children(units[at], at)
            if units[at] & 256:
                start = units[below] & 0x7FFFFFFF
                rules[(key + bytes([byte])).decode("utf-8", "replace")] = texts[start:texts.index(b"\0", start)].decode()
            waiting.append((key + bytes([byte]), below))
    return rules


class Normalizer:
    """Applies a model's normaliser settings and keeps the alignment with the text."""

    def __init__(self, settings: bytes):
        fields = dict(message_fields(settings))
        self.rules = character_rules(fields.get(CHARACTER_MAP, b""))
        self.prefix = bool(fields.get(DUMMY_PREFIX, 1))
        self.squeeze = bool(fields.get(REMOVE_EXTRA_SPACES, 1))
        self.space = SPACE if fields.get(ESCAPE_SPACES, 1) else " "
        self.longest = max(map(len, self.rules), default=0)
        firsts = "".join(map(regex.escape, sorted({k[0] for k in self.rules})))
        self.starts = regex.compile(f"[{firsts}]") if firsts else None
        self.marks_spaces_only = not self.rules and not self.squeeze and self.space == SPACE

    def marked(self, text: str) -> str:
        """The text with its spaces, and its beginning if the model wants that, marked."""
        return (" " * (self.prefix and text != "") + text).replace(" ", self.space)

    def replaced(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The text after the character map; the range of characters that each of its own stands for."""
        parts, starts, stops, at = [], [], [], 0
        while self.starts and (found := self.starts.search(text, at)):
            start = found.start()
            size = next((n for n in range(min(self.longest, len(text) - start), 0, -1)
                         if text[start:start + n] in self.rules), 0)
            new = self.rules[text[start:start + size]] if size else text[start]
            size = max(size, 1)
            parts += [text[at:start], new]
            starts += [np.arange(at, start), np.full(len(new), start)]
            stops += [np.arange(at, start) + 1, np.full(len(new), start + size)]
            at = start + size
        rest = np.arange(at, len(text))
        return "".join([*parts, text[at:]]), np.concatenate([*starts, rest]), np.concatenate([*stops, rest + 1])

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, with the range of the text's characters that each of its own stands for.

        The prefix that marks the first word's beginning stands for an empty range.
        """
        text, starts, stops = self.replaced(text)
        if self.squeeze:
            spaces = np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
            text = regex.sub(" +", " ", text.strip(" "))
            keep = np.flatnonzero(~(spaces & np.concatenate([[True], spaces[:-1]])))[:len(text)]
            starts, stops = starts[keep], stops[keep]
        if text and self.prefix:
            starts, stops = np.concatenate([starts[:1], starts]), np.concatenate([starts[:1], stops])
        text = self.marked(text)
        if self.squeeze:  # the mark for a space counts as one here
            text = text.rstrip(self.space)
        return text, starts[:len(text)], stops[:len(text)]


class Codec:
    """Encodes and decodes with one SentencePiece model that falls back to bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = bytes([NORMALIZER << 3 | 2, len(_AS_IT_IS)]) + _AS_IT_IS
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model + plain)
        fields = list(message_fields(model))
        self.normalize = Normalizer(b"".join(v for k, v in fields if k == NORMALIZER))
        names = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        if not any(map(self.library.is_byte, range(len(names)))):
            raise ValueError("the model has no byte pieces, so unknown characters would be lost")
        in_bytes = [1 if self.library.is_byte(i) else len(n.encode()) for i, n in enumerate(names)]
        self.bytes_of = np.array(in_bytes)
        #: The same if each mark for a space stands for a plain space.
        self.plain_bytes_of = self.bytes_of - [(len(SPACE.encode()) - 1) * n.count(SPACE) for n in names]
        #: Without pieces that run over a word's end, every word has the same pieces everywhere.
        self.by_word = not any(regex.search(f"[^{SPACE}]{SPACE}", n) for n in names)
        self.decimals = list(map(str, range(len(names))))
        #: Words with their ids, as the bytes of 32-bit integers.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, normalized: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; the texts are normalised already.

        Words that are not remembered go to the library in one call for all texts.
        """
        if not self.by_word:
            return [np.array(i, np.int32) for i in self.pieces.encode(normalized, num_threads=1)]
        words = list(map(words_of, normalized))
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        unseen = set().union(*words).difference(self.recent)
        self.recent.update((w, self.older[w]) for w in unseen if w in self.older)
        if new := [w for w in unseen if w not in self.older]:
            found = self.pieces.encode(new, num_threads=1)
            self.recent.update((w, array("i", i).tobytes()) for w, i in zip(new, found))
        return [np.frombuffer(b"".join(map(self.recent.__getitem__, w)), np.int32) for w in words]

    def encode(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text, and the first and past-the-last byte of the text that each id stands for.

        Where normalisation replaced characters by others of another length, a
        piece that holds a part of the replacement stands for all of them.
        """
        texts = [t or "" for t in texts]
        marks_only = [self.normalize.marks_spaces_only and SPACE not in t for t in texts]
        forms = [(self.normalize.marked(t),) if m else self.normalize(t) for t, m in zip(texts, marks_only)]
        for text, (normalized, *ranges), ids in zip(texts, forms, self.ids([f[0] for f in forms])):
            if ranges:
                yield ids, *self.spans(text, normalized, *ranges, ids)
            else:
                sizes = self.plain_bytes_of[ids]
                ends = np.cumsum(sizes) - self.normalize.prefix
                yield ids, np.maximum(ends - sizes, 0).astype(np.int32), ends.astype(np.int32)

    def spans(self, text: str, normalized: str, starts: np.ndarray, stops: np.ndarray,
              ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of the text for the ids of its normalised form, whose characters stand for the given ranges."""
        if not len(ids):
            return np.empty(0, np.int32), np.empty(0, np.int32)
        own = np.concatenate([[0], np.cumsum(utf8_sizes(text))])
        sizes = utf8_sizes(normalized)
        char_of = np.repeat(np.arange(len(sizes)), sizes)  # of each normalised byte
        ends = np.cumsum(self.bytes_of[ids])
        first, last = ends - self.bytes_of[ids], ends - 1
        began = np.cumsum(sizes) - sizes
        moved = own[stops] - own[starts] != sizes
        a, b = char_of[first], char_of[last]
        return (np.where(moved[a], own[starts[a]], own[starts[a]] + first - began[a]).astype(np.int32),
                np.where(moved[b], own[stops[b]], own[starts[b]] + last - began[b] + 1).astype(np.int32))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def words_of(normalized: str) -> list[str]:
    """The words of a normalised text, each with the marks for the spaces before it."""
    if " " in normalized or SPACE * 2 in normalized or normalized.endswith(SPACE):
        return _UNITS.findall(normalized)
    return normalized.replace(SPACE, " " + SPACE).split(" ")  # much faster; an empty word has no ids


def utf8_sizes(text: str) -> np.ndarray:
    """Bytes that each character of a text takes in UTF-8."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)


@cache
def codec_of(model: bytes) -> Codec:
    """One codec for each model and Python worker."""
    return Codec(model)


def encode_documents(docs: DataFrame, model_file: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, ``ids``, and each piece's byte span as ``starts`` and ``ends``.

    No begin or end ids are added. Null and empty texts have no ids. Repeated
    rows stay repeated. ``model_file`` is read where the job is started.
    """
    model = _read(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for ids, texts in _runs(batches):
            columns = zip(*codec.encode(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(list(c), pa.list_(pa.int32())) for c in columns)],
                names=["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids array<int>, starts array<int>, ends array<int>")


def round_trip_digests(docs: DataFrame, model_file: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of ids, and digests of the ids and of the text decoded from them.

    ``ids_sha256`` is taken of the decimal ids joined by commas, and
    ``decoded_sha256`` of the decoded text in UTF-8, so two encodings of a
    corpus can be compared without storing either. ``spans_cover`` tells whether
    the pieces' byte spans cover the whole text without a gap.
    """
    model = _read(model_file)

    def digests(codec: Codec, text: str | None, found: tuple[np.ndarray, ...]) -> tuple[int, str, str, bool]:
        ids, starts, ends = found[0].tolist(), *found[1:]
        size = len((text or "").encode())
        covers = bool((starts[1:] <= ends[:-1]).all() and starts[0] == 0 and ends[-1] == size) if ids else size == 0
        return (len(ids), hashlib.sha256(",".join(map(codec.decimals.__getitem__, ids)).encode()).hexdigest(),
                hashlib.sha256(codec.decode(ids).encode()).hexdigest(), covers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for ids, texts in _runs(batches):
            n, of_ids, of_text, covers = zip(*map(digests, repeat(codec), texts, codec.encode(texts)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text), pa.array(covers)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_cover"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, "
             "decoded_sha256 string, spans_cover boolean")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts in runs of a bounded number of characters; only one run's texts are held as strings."""
    for batch in batches:
        for run in slices_of([len(t.as_py() or "") for t in batch.column(1)], RUN_CHARS):
            part = batch.slice(run.start, run.stop - run.start)
            yield part.column(0), part.column(1).to_pylist()


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
