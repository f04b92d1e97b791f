"""Stream joins in time: window joins, interval joins and the last row before a time.

The first two are inner equi-joins on a key plus a time condition.  Joining on the
key alone would send every row of a hot key to one task and compare all its
pairs; instead a time bucket becomes part of the join key:

* window join: the window start itself;
* interval join: buckets of width ``upper - lower``; each left row is
  copied to the (at most two) buckets its range touches, each right row
  sits in one bucket, and the exact range is a residual condition.  Every
  matching pair meets in exactly one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.timefmt import window_start_ms
from sluice.operators.scan import prefix_scan


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ms: str,
                right_ms: str, size_ms: int) -> DataFrame:
    """Pairs with equal keys whose times fall in the same tumbling window.

    Adds ``window_start_ms``; columns of both sides must not collide apart
    from ``keys``.
    """
    lw = left.withColumn("window_start_ms", window_start_ms(F.col(left_ms), size_ms))
    rw = right.withColumn("window_start_ms", window_start_ms(F.col(right_ms), size_ms))
    return lw.join(rw, on=[*keys, "window_start_ms"], how="inner")


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ms: str,
                  right_ms: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys where ``l + lower <= r <= l + upper`` (inclusive).

    Columns of both sides must not collide apart from ``keys``.
    """
    width = max(upper_ms - lower_ms, 1)
    lo = window_start_ms(F.col(left_ms) + F.lit(lower_ms), width)
    hi = window_start_ms(F.col(left_ms) + F.lit(upper_ms), width)
    lb = left.withColumn("_bucket", F.explode(F.sequence(lo, hi, F.lit(width)))).alias("_l")
    rb = right.withColumn("_bucket", window_start_ms(F.col(right_ms), width)).alias("_r")

    def lcol(c: str):
        return F.col(f"_l.{c}")

    def rcol(c: str):
        return F.col(f"_r.{c}")

    cond = [lcol(k) == rcol(k) for k in keys] + [
        lcol("_bucket") == rcol("_bucket"),
        rcol(right_ms) >= lcol(left_ms) + F.lit(lower_ms),
        rcol(right_ms) <= lcol(left_ms) + F.lit(upper_ms)]
    joined = lb.join(rb, on=cond, how="inner")
    return joined.select(*[lcol(c) for c in left.columns],
                         *[rcol(c) for c in right.columns if c not in keys])


def last_before_join(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, order: str,
                     cols: Sequence[str], prefix: str, *, blocks: tuple[int, int] | None = None) -> DataFrame:
    """Every left row with the newest right row of its key at or before its ``time``.

    Among right rows of one time the one with the highest ``order`` counts. Both
    sides have ``keys``, ``time`` and ``order``. Adds ``<prefix><col>`` for each
    of ``cols``, null where no right row is old enough. Both sides are scanned
    as one sequence, so old matches cost no more than new ones. ``blocks`` are
    those of ``time`` on both sides, if they are known.
    """
    found = F.struct(time, order, *[F.col(c) for c in cols if c not in (time, order)])
    both = left.withColumn("_side", F.lit(1)).unionByName(
        right.select(*keys, time, order, F.lit(0).alias("_side"), found.alias("_r")), allowMissingColumns=True)
    scanned = prefix_scan(both, keys, [time, "_side", order], {"_last": ("max", F.col("_r"))}, blocks=blocks)
    return scanned.where(F.col("_side") == 1).select(
        *left.columns, *[F.col("_last")[c].alias(f"{prefix}{c}") for c in cols])


def interval_totals(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, value: str,
                    lower_ms: int, upper_ms: int) -> DataFrame:
    """Every left row with the number of right rows of its key near it in time, and their sum and maximum.

    Near are times from ``lower_ms`` to ``upper_ms`` around the left row's, both
    included. No pairs are made: time is cut into panes as long as the interval,
    which so covers the end of the pane it starts in and the beginning of the next.
    Each left row goes to the pane in which its interval starts, and each right row
    to its own pane and to the one before, a pane's length earlier. Running totals
    from both ends of a pane give the two parts. Adds ``n`` (0 if there are none),
    ``<value>_sum`` and ``<value>_max``. Left rows are distinct; equal ones come out
    as one row that adds up their totals.
    """
    width = upper_ms - lower_ms + 1
    asked = left.where(F.col(time).isNotNull()).withColumns({time: F.col(time) + F.lit(lower_ms), "_kind": F.lit(0)})
    copies = F.array(F.struct(F.col(time).alias("t"), F.lit(1).alias("kind")),
                     F.struct((F.col(time) - F.lit(width)).alias("t"), F.lit(2).alias("kind")))
    given = right.select(*keys, F.col(value).alias("_v"), F.explode(copies).alias("_at")).select(
        *keys, "_v", F.col("_at.t").alias(time), F.col("_at.kind").alias("_kind"))
    both = asked.unionByName(given, allowMissingColumns=True).withColumn("_pane", window_start_ms(F.col(time), width))
    pane = Window.partitionBy(*keys, "_pane")
    # Right rows at the very start of an interval belong to the end of its pane.
    ends, begins = pane.orderBy(F.desc(time), F.desc("_kind")), pane.orderBy(time, "_kind")

    def parts(function, column):
        return [function(F.when(F.col("_kind") == kind, column)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                for w, kind in ((ends, 1), (begins, 2))]

    counts, sums, highest = parts(F.count, F.lit(1)), parts(F.sum, F.col("_v").cast("bigint")), parts(F.max, F.col("_v"))
    found = both.select(*left.columns, "_pane", "_kind", (counts[0] + counts[1]).alias("_n"),
                        F.coalesce(sums[0] + sums[1], *sums).alias("_sum"), F.greatest(*highest).alias("_max"))
    # Equal rows share a pane, so with it among the columns they are merged where they are.
    merged = found.where(F.col("_kind") == 0).groupBy(*left.columns, "_pane").agg(
        F.sum("_n").alias("n"), F.sum("_sum").alias(f"{value}_sum"), F.max("_max").alias(f"{value}_max"))
    return merged.withColumn(time, F.col(time) - F.lit(lower_ms)).drop("_pane")
