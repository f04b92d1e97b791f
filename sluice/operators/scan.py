"""Ordered scans that stay parallel under skewed keys.

Running aggregates, watermarks and "previous/next row" lookups need rows in
order.  ``Window.partitionBy(key).orderBy(seq)`` would do it, but it sorts a
whole key inside one task: a sensor holding a third of the rows, or a
no-key watermark over the whole table, would run on a single core.

Both helpers here cut the order axis into equal-width **blocks** and work in
three steps, each a plain DataFrame operation:

1. within each ``(key, block)``: an ordinary window, so a hot key is spread
   over as many tasks as it has blocks;
2. per ``(key, block)``: a partial aggregate (one small row per block), and
   over those rows a window per key that carries the total of all earlier
   blocks.  That window holds at most ``max_blocks`` rows per key;
3. an equi-join on ``(key, block)`` combines the two.  The join side is the
   small block table; AQE broadcasts it when its measured size allows.

The block width is derived from the row count and the value range of the
first order column, so the number of blocks is bounded whatever the scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
ROWS_PER_BLOCK = 1 << 20
MAX_BLOCKS = 1 << 16


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeric(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp"))
    return c.cast("bigint")


def block_plan(df: DataFrame, on: str | Column, *,
               rows_per_block: int = ROWS_PER_BLOCK,
               max_blocks: int = MAX_BLOCKS) -> tuple[int, int]:
    """``(low, width)`` of the blocks over the numeric column ``on``.

    One aggregate job over a single column.  Aims for ``rows_per_block`` rows
    per block, at least four blocks per core of the cluster and at most
    ``max_blocks`` blocks between the 1st and the 99th percentile.  Values
    beyond those, such as times of a clock that was never set, fall into further
    blocks of the same width, so they cannot stretch the blocks of the rest.
    """
    low, high, n = bulk_range(df, _col(on))
    if not n:
        return 0, 1
    return blocks_for_range(df.sparkSession, low, high, n,
                            rows_per_block=rows_per_block, max_blocks=max_blocks)


def bulk_range(df: DataFrame, *values: Column) -> tuple[int, int, int]:
    """Range that holds the 1st to 99th percentile of every value, and the number of rows."""
    row = df.agg(F.count(values[0]).alias("n"), *[
        F.percentile_approx(v, F.array(F.lit(0.01), F.lit(0.99)), F.lit(1000)).alias(f"q{i}")
        for i, v in enumerate(values)]).first()
    ranges = [row[f"q{i}"] for i in range(len(values)) if row[f"q{i}"]]
    if not ranges:
        return 0, 0, 0
    return int(min(r[0] for r in ranges)), int(max(r[1] for r in ranges)), int(row["n"])


def blocks_for_range(spark, lo: int, hi: int, n: int, *, rows_per_block: int = ROWS_PER_BLOCK,
                     max_blocks: int = MAX_BLOCKS) -> tuple[int, int]:
    """``(low, width)`` of blocks covering ``[lo, hi]`` for about ``n`` rows."""
    span = hi - lo + 1
    cores = spark.sparkContext.defaultParallelism
    blocks = max(n // rows_per_block, 4 * cores, 1)
    blocks = max(1, min(blocks, max_blocks, span))
    width = -(-span // blocks)
    return lo, width


def _with_block(df: DataFrame, order: Sequence[str | Column],
                block_on: str | Column | None,
                blocks: tuple[int, int] | None) -> DataFrame:
    if block_on is None:
        first = order[0]
        if isinstance(first, str):
            dtype = dict(df.dtypes)[first]
            block_on = _numeric(F.col(first), dtype)
        else:
            block_on = first
    x = _col(block_on)
    lo, width = blocks if blocks is not None else block_plan(df, x)
    # floor of a correctly rounded quotient is monotone in x, which is all
    # the scan needs: rows in order never move to an earlier block.
    return df.withColumn(BLOCK, F.floor((x - F.lit(lo)) / F.lit(width)).cast("bigint"))


def with_blocks(df: DataFrame, on: str, blocks: tuple[int, int]) -> DataFrame:
    """Add the block of every row, for work that has to bring a block's rows together before a scan or fold."""
    return _with_block(df, [on], None, blocks)


_WINDOW_FN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE_FN = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, inner: Column, carry: Column) -> Column:
    if kind == "count":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        return F.when(inner.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if kind == "max":
        return F.greatest(inner, carry)
    return F.least(inner, carry)


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                aggs: dict[str, tuple[str, Column]], *, inclusive: bool = True,
                block_on: str | Column | None = None,
                blocks: tuple[int, int] | None = None) -> DataFrame:
    """Running aggregates per key in ``order``, computed block-wise.

    ``aggs`` maps an output column to ``(kind, expr)`` with kind one of
    ``sum``, ``count`` (non-null values), ``max`` or ``min``; ``max`` and
    ``min`` also work on structs, which gives arg-max and first/last row.
    ``inclusive=False`` aggregates the rows strictly before each row.
    ``keys`` must be non-null columns; ``order`` must be unique per key and
    its first column decides the blocks (or ``block_on``).
    """
    keys = list(keys)
    d = _with_block(df, order, block_on, blocks)
    names = list(aggs)
    for i, name in enumerate(names):
        d = d.withColumn(f"_in{i}", aggs[name][1])
    frame_end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*keys, BLOCK).orderBy(*[_col(o) for o in order])
            .rowsBetween(Window.unboundedPreceding, frame_end))
    body = d.select("*", *[_WINDOW_FN[aggs[n][0]](f"_in{i}").over(w_in).alias(f"_a{i}")
                           for i, n in enumerate(names)])
    part = d.groupBy(*keys, BLOCK).agg(*[_WINDOW_FN[aggs[n][0]](f"_in{i}").alias(f"_p{i}")
                                         for i, n in enumerate(names)])
    w_carry = (Window.partitionBy(*keys).orderBy(BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = part.select(*keys, BLOCK, *[_MERGE_FN[aggs[n][0]](f"_p{i}").over(w_carry).alias(f"_c{i}")
                                         for i, n in enumerate(names)])
    joined = body.join(carry, on=[*keys, BLOCK], how="left")
    out = [F.col(c) for c in df.columns]
    out += [_combine(aggs[n][0], F.col(f"_a{i}"), F.col(f"_c{i}")).alias(n)
            for i, n in enumerate(names)]
    return joined.select(*out)


def neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             cols: Sequence[str], *, direction: int = 1, prefix: str | None = None,
             block_on: str | Column | None = None,
             blocks: tuple[int, int] | None = None) -> DataFrame:
    """Add the next (``direction=1``) or previous (``-1``) row's ``cols``.

    The same key, in ``order``; null for the last (first) row of a key.
    Output columns are ``<prefix><col>``, prefix defaulting to ``next_`` or
    ``prev_``.
    """
    keys = list(keys)
    prefix = prefix or ("next_" if direction > 0 else "prev_")
    d = _with_block(df, order, block_on, blocks)
    order_cols = [_col(o) for o in order]
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    shift = F.lead if direction > 0 else F.lag
    w_in = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols)
    body = d.select("*", shift(payload).over(w_in).alias("_nb"))
    # first (or last) row of each block, found by comparing order structs
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], payload.alias("_v"))
    edge = F.min(ordered) if direction > 0 else F.max(ordered)
    part = d.groupBy(*keys, BLOCK).agg(edge.alias("_edge"))
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    carry = part.select(*keys, BLOCK, shift(F.col("_edge._v")).over(w_blocks).alias("_far"))
    joined = body.join(carry, on=[*keys, BLOCK], how="left")
    found = F.coalesce(F.col("_nb"), F.col("_far"))
    return joined.select(*[F.col(c) for c in df.columns],
                         *[found[c].alias(f"{prefix}{c}") for c in cols])
