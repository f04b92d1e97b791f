"""Fill-in-the-middle training texts: a text cut in three, its middle moved to the end.

Cuts are drawn in lines or characters, the text is cut in bytes, and lengths are
reported in characters. A sparse index converts between the two: it holds only
the characters of more than one byte, so stretches of ASCII cost nothing and are
converted by addition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle. No text that holds one is cut.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


class WideCharacters:
    """The characters of more than one byte in UTF-8 data, and the excess bytes up to each."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        first = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.number = self.at - self.excess[:-1]

    def characters(self, at_byte: np.ndarray) -> np.ndarray:
        """How many characters stand before each byte position."""
        return at_byte - self.excess[np.searchsorted(self.at, at_byte)]

    def bytes(self, at_character: np.ndarray) -> np.ndarray:
        """How many bytes stand before each character."""
        return at_character + self.excess[np.searchsorted(self.number, at_character)]


def _data_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts and the last one ends."""
    raw = texts.cast(pa.large_binary())
    _, bounds, data = raw.buffers()
    return (np.frombuffer(data or b"", np.uint8),
            np.frombuffer(bounds, np.int64)[raw.offset:raw.offset + len(raw) + 1])


def _line_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, draws: list) -> tuple[np.ndarray, list]:
    """Lines in each text, and for each column of draws the byte at which that line starts."""
    breaks = np.flatnonzero(data == ord("\n"))
    first, last = np.searchsorted(breaks, starts), np.searchsorted(breaks, ends)
    open_end = np.zeros(len(starts), bool)
    filled = ends > starts
    open_end[filled] = data[ends[filled] - 1] != ord("\n")
    n = last - first + open_end
    after = np.concatenate([breaks + 1, [0]])
    cuts = [draw % (n + 1) for draw in draws]
    return n, [np.where(k == 0, starts, np.where(k > last - first, ends, after[np.minimum(first + k - 1, len(breaks))]))
               for k in cuts]


def _character_cuts(wide: WideCharacters, starts: np.ndarray, ends: np.ndarray, draws: list) -> tuple[np.ndarray, list]:
    """Characters in each text, and for each column of draws the byte at which that character starts."""
    first = wide.characters(starts)
    n = wide.characters(ends) - first
    return n, [wide.bytes(first + draw % (n + 1)) for draw in draws]


def rearranged(texts: pa.Array, forms: pa.Array, draws: list[np.ndarray], unit: str) -> pa.Array:
    """Units of each text, lengths of its prefix and middle, and the text in its new form."""
    data, bounds = _data_of(texts)
    starts, ends = bounds[:-1], bounds[1:]
    wide = WideCharacters(data)
    n, cuts = (_line_cuts(data, starts, ends, draws) if unit == "line"
               else _character_cuts(wide, starts, ends, draws))
    a, b = np.minimum(*cuts), np.maximum(*cuts)
    at_start, at_a, at_b = (wide.characters(x) for x in (starts, a, b))

    whole, marks = memoryview(data), [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    outputs = []
    for form, start, i, j, end in zip(forms.to_pylist(), starts.tolist(), a.tolist(), b.tolist(), ends.tolist()):
        if form == PLAIN:
            outputs.append(bytes(whole[start:end]))
            continue
        before, after = (marks[0], whole[start:i]), (marks[1], whole[j:end])
        outputs.append(b"".join([*(before + after if form == PSM else after + before), marks[2], whole[i:j]]))
    plain = pc.equal(forms, PLAIN)
    return pa.StructArray.from_arrays([
        pa.array(n, pa.int64()),
        pc.if_else(plain, None, pa.array(at_a - at_start, pa.int64())),
        pc.if_else(plain, None, pa.array(at_b - at_a, pa.int64())),
        pa.array(outputs, pa.binary()).cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)),
    ], names=["n", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", unit: str = "line",
    seed: int = 7, percent: int = 100, spm_percent: int = 50,
) -> DataFrame:
    """Every document cut at two units (``line`` or ``character``) and rearranged.

    Returns doc_id, n (units in the text), form, prefix_chars, middle_chars and
    output. Form ``psm`` puts prefix, suffix and middle one after the other,
    ``spm`` starts with the suffix. ``plain`` is the text as it was: empty texts,
    texts that hold one of the marks, and all but ``percent`` of the others. All
    choices depend on the seed and the id alone; documents without an id share
    theirs. A null text counts as empty, and repeated rows stay repeated.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = F.when((whole == "") | marked | (draws[2] % 100 >= percent), PLAIN).when(
        draws[3] % 100 < spm_percent, SPM).otherwise(PSM)

    @F.arrow_udf("struct<n: bigint, prefix_chars: bigint, middle_chars: bigint, output: string>")
    def cut_up(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        return rearranged(texts, forms, [c.to_numpy(zero_copy_only=False) for c in (one, other)], unit)

    cut = cut_up(whole, form, draws[0], draws[1])
    return docs.select(F.col(doc_id).alias("doc_id"), form.alias("form"), cut.alias("cut")).select(
        "doc_id", "cut.n", "form", "cut.prefix_chars", "cut.middle_chars", "cut.output")


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made this output from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == PLAIN, output).when(
        form == PSM, F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
