"""Running (per-row) aggregates per key and count-based windows.

A keyed running aggregate emits one row per input row: the aggregate of the
key's rows up to and including it, in arrival order.  All of them are built
on :func:`sluice.operators.scan.prefix_scan`, so a key holding a large share
of the rows is still processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.scan import prefix_scan

# Rows of a key that one sliding sum task holds together; far more than any window's size.
STRETCH_ROWS = 100_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  out: str = "n", blocks: tuple[int, int] | None = None) -> DataFrame:
    """Number of the key's rows at or before each row (1 for the first)."""
    return prefix_scan(df, keys, order, {out: ("count", F.lit(1))}, blocks=blocks)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                value: str, out: str = "sum") -> DataFrame:
    """Sum of non-null ``value`` so far as ``bigint``; null while all are null."""
    return prefix_scan(df, keys, order, {out: ("sum", F.col(value).cast("bigint"))})


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                value: str, out: str = "max") -> DataFrame:
    """Largest non-null ``value`` so far; null while all are null."""
    return prefix_scan(df, keys, order, {out: ("max", F.col(value))})


def with_first_row(df: DataFrame, keys: Sequence[str], order_col: str,
                   cols: Sequence[str], aggs: dict | None = None,
                   order: Sequence[str | Column] | None = None) -> DataFrame:
    """Add ``first_<col>``: the columns of the key's first row in ``order_col``.

    Extra running ``aggs`` (as for :func:`prefix_scan`) share the same scan.
    """
    first = F.struct(F.col(order_col).alias("_o"), *[F.col(c).alias(c) for c in cols])
    spec = {"_first": ("min", first)}
    spec.update(aggs or {})
    scanned = prefix_scan(df, keys, order or [order_col], spec)
    return scanned.select(*[F.col(c) for c in scanned.columns if c != "_first"],
                          *[F.col("_first")[c].alias(f"first_{c}") for c in cols])


def running_max_by(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                   cols: Sequence[str], prefix: str = "best_") -> DataFrame:
    """The whole row holding the largest ``value`` so far, earliest on ties.

    Rows with a null ``value`` never win over a non-null one; while every
    value so far is null the key's first row is chosen.  Adds
    ``<prefix><col>`` for ``order_col`` and each of ``cols``.
    """
    v = F.col(value)
    rank = F.struct(v.isNotNull().alias("_has"), F.coalesce(v, F.lit(0)).alias("_v"),
                    (-F.col(order_col)).alias("_o"),
                    *[F.col(c).alias(c) for c in dict.fromkeys([order_col, *cols])])
    scanned = prefix_scan(df, keys, [order_col], {"_best": ("max", rank)})
    picked = dict.fromkeys([order_col, *cols])
    return scanned.select(*[F.col(c) for c in df.columns],
                          *[F.col("_best")[c].alias(f"{prefix}{c}") for c in picked])


def count_windows(df: DataFrame, keys: Sequence[str], order_col: str, size: int,
                  aggs: Sequence[Column]) -> DataFrame:
    """Consecutive blocks of ``size`` rows per key; incomplete tails dropped.

    Returns ``keys``, ``block`` (from 0) and ``aggs`` for every full block.
    """
    numbered = running_count(df, keys, [order_col], out="_rn")
    blocked = numbered.withColumn("block", ((F.col("_rn") - 1) / F.lit(size)).cast("int"))
    grouped = blocked.groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("_size"), *aggs)
    return grouped.where(F.col("_size") == size).drop("_size")


def sliding_count_windows(df: DataFrame, keys: Sequence[str], order_col: str,
                          value: str, size: int, slide: int) -> DataFrame:
    """At every ``slide``-th row of a key, the sum over its last ``size`` rows.

    A key's numbered rows are cut into stretches, and the last rows of each are
    copied to the next one, so every sum finds its rows in one stretch and a hot
    key stays spread out.  Adds ``n`` (rows summed) and ``vc_sum`` (null if all
    summed values are null).
    """
    at = F.col("_rn") - 1
    own = F.floor(at / STRETCH_ROWS)
    numbered = running_count(df, keys, [order_col], out="_rn").withColumns({
        "_own": own, "_in": F.explode(F.array_distinct(F.array(own, F.floor((at + size - 1) / STRETCH_ROWS))))})
    last = Window.partitionBy(*keys, "_in").orderBy("_rn").rowsBetween(1 - size, Window.currentRow)
    summed = numbered.withColumn("vc_sum", F.sum(F.col(value).cast("bigint")).over(last))
    return summed.where((F.col("_in") == F.col("_own")) & (F.col("_rn") % slide == 0)).select(
        *df.columns, F.least(F.col("_rn"), F.lit(size)).cast("int").alias("n"), "vc_sum")
