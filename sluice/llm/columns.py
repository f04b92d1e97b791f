"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use, in any letter case."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in (f"{base}_{i}" for i in count()) if n not in taken)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def small_side(stored: DataFrame, most_rows: int) -> DataFrame:
    """Mark one side of a join for broadcast if it has no more rows than given; else Spark chooses the join.

    The table is counted, so it should be stored or cheap to compute.
    """
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def slices_of(lengths: list[int], most: int) -> Iterator[slice]:
    """Cut consecutive items into runs whose lengths add up to at most ``most``.

    An item that is longer on its own makes a run by itself.
    """
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield slice(start, len(lengths))
