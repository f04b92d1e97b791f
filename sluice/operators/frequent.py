"""The most frequent values of a column that has too many to count them all at once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_counts(df: DataFrame, column: str, held: int) -> DataFrame:
    """Lower bounds ``n`` for the counts of frequent strings, from tables of at most twice ``held`` values a task.

    When a table is full, the same number is taken from all its counts and the
    values left without any go. A row without a value has the sum of these
    numbers: no string, found or not, occurs more often than its ``n`` and that sum.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, taken = Counter(), 0
        for batch in batches:
            found = pc.value_counts(batch.column(0))
            for value, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
                counts[value] += n
            if len(counts) > 2 * held:
                less = sorted(counts.values(), reverse=True)[held]
                taken += less
                counts = Counter({v: n - less for v, n in counts.items() if n > less})
        yield pa.record_batch({"value": pa.array([*counts, None], pa.string()), "n": pa.array([*counts.values(), taken], pa.int64())})

    strings = df.select(F.col(column).alias("value")).where("value IS NOT NULL")
    return strings.mapInArrow(summed, "value string, n bigint").groupBy("value").agg(F.sum("n").alias("n"))


def most_frequent(df: DataFrame, column: str, k: int, held: int = 100_000) -> DataFrame:
    """The ``k`` most frequent strings with their exact counts; equal counts rank by the string.

    Bounded tables name the candidates and only these are counted. If a string
    that no table holds could still be among the first ``k``, larger tables are
    tried. Returns rank, ``column`` and n; nulls don't count.
    """
    while True:
        found = frequent_counts(df, column, held).checkpoint()
        missed = found.where("value IS NULL").agg(F.max("n")).first()[0] or 0
        named = found.where("value IS NOT NULL")
        highest = named.orderBy(F.desc("n")).limit(k).agg(F.count("*"), F.min("n")).first()
        least = highest[1] if highest[0] == k else 0
        if not missed or missed < least:
            break
        held *= 4
    candidates = named.where(F.col("n") + missed >= least).select(F.col("value").alias(column))
    counted = df.select(column).join(candidates, column, "left_semi").groupBy(column).agg(F.count("*").alias("n"))
    first = counted.orderBy(F.desc("n"), column).limit(k)
    return first.select(F.row_number().over(Window.orderBy(F.desc("n"), column)).alias("rank"), column, "n")
