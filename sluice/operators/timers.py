"""Per-key timers and idle detection on bounded inputs.

A stream job registers timers per key and fires them when the watermark
(event time) or the wall clock (processing time) reaches them.  On a
stored table the firing of every registration is found exactly:

* event time: the first row after which the watermark reaches the timer,
  found by a descending scan that merges watermark points and timer
  registrations in one order;
* processing time with delete-on-next-row: a timer fires unless the key's
  next row arrives before it, which is a "next row" lookup.

Both run on the blocked scans, so hot keys and the global watermark order
stay parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.eventtime import with_watermark_columns
from sluice.operators.joins import last_before_join
from sluice.operators.scan import BLOCK, block_plan, blocks_for_range, bulk_range, neighbor, prefix_scan, with_blocks


def event_time_timer_firings(df: DataFrame, *, key: str, order: str, event_ms: str,
                             timer_ms, delay_ms: int,
                             blocks: tuple[int, int] | None = None) -> DataFrame:
    """Firings of event-time timers registered by every row.

    Each row registers ``timer_ms`` (a Column over the row) for its key.
    The watermark after row ``j`` is the largest ``event_ms`` so far minus
    ``delay_ms`` minus 1.  A registration by row ``r`` fires after the first
    row, ``r`` or later, that raises the watermark to the timer or beyond it, or
    at end of input (``fired_seq`` null).  A timer that is due already when it
    is registered so waits for the next rise.  Registrations of one (key, timer) that fire
    together collapse to one firing.  Returns ``key``, ``timer_ms`` and
    ``fired_seq``.
    """
    marked = with_watermark_columns(df.select(key, order, event_ms), [order], event_ms,
                                    delay_ms, before="_wb", after="_wa", blocks=blocks)
    rises = F.col("_wb").isNull() | (F.col("_wa") > F.col("_wb"))
    # the same blocks, read from the last row to the first
    low, width = blocks or block_plan(df, order)
    ahead = prefix_scan(marked.withColumn("_back", -F.col(order)), [], ["_back"],
                        {"_next_rise": ("min", F.when(rises, F.col(order)))}, blocks=(-low, width))
    regs = ahead.select(F.col(key).alias("_key"), F.col(order).alias("_reg_seq"),
                        timer_ms.alias("_value"), F.lit(1).alias("_type"),
                        F.lit(None).cast("bigint").alias("_point_seq"), "_next_rise")
    # only rows that raise the watermark can be the first to reach a timer
    advances = marked.where(rises)
    points = advances.select(F.lit(None).cast(dict(df.dtypes)[key]).alias("_key"),
                           F.lit(None).cast("bigint").alias("_reg_seq"),
                           F.col("_wa").alias("_value"), F.lit(0).alias("_type"),
                           F.col(order).cast("bigint").alias("_point_seq"),
                           F.lit(None).cast("bigint").alias("_next_rise"))
    both = regs.unionByName(points).withColumn("_neg", -F.col("_value"))
    # Size the blocks of timers and watermarks from the input, without running the watermark scan.
    low, high, n = bulk_range(df, timer_ms, F.col(event_ms) - F.lit(delay_ms + 1))
    value_blocks = blocks_for_range(df.sparkSession, -high, -low, 2 * n) if n else (0, 1)
    # Descending value, points before registrations on ties: the minimum
    # point seq seen so far is the first row whose watermark >= the timer.
    scanned = prefix_scan(both, [], ["_neg", "_type", "_point_seq", "_reg_seq"],
                          {"_first": ("min", F.col("_point_seq"))}, blocks=value_blocks)
    fired = (scanned.where(F.col("_type") == 1)
             .select(F.col("_key").alias(key), F.col("_value").alias("timer_ms"),
                     F.when(F.col("_first") >= F.col("_reg_seq"), F.col("_first"))
                     .when(F.col("_first").isNotNull(), F.col("_next_rise")).alias("fired_seq")))
    return fired.dropDuplicates([key, "timer_ms", "fired_seq"])


def processing_timer_firings(df: DataFrame, keys: Sequence[str], arrival: str, tie: str,
                             timeout_ms: int) -> DataFrame:
    """Per-key inactivity timers, deleted and re-registered by every row.

    Each row sets the key's timer to ``arrival + timeout``; the timer fires
    unless the key's next row arrives strictly before it.  Returns the
    input columns plus ``alert_ts`` for every row whose timer fires.
    """
    nxt = neighbor(df, keys, [arrival, tie], [arrival], direction=1)
    due = F.col(arrival) + F.expr(f"INTERVAL {timeout_ms} MILLISECONDS")
    fired = nxt.where(F.col(f"next_{arrival}").isNull() | (F.col(f"next_{arrival}") >= due))
    return fired.withColumn("alert_ts", due).drop(f"next_{arrival}")


def idle_spans(df: DataFrame, keys: Sequence[str], arrival: str, tie: str,
               idle_ms: int) -> DataFrame:
    """Spans in which a key (a feed) sent nothing for more than ``idle_ms``.

    One row per gap between consecutive rows longer than the timeout:
    ``idle_from`` (earlier arrival + timeout) and ``idle_until`` (the next
    arrival), with the earlier row's columns.
    """
    nxt = neighbor(df, keys, [arrival, tie], [arrival], direction=1)
    after = F.col(arrival) + F.expr(f"INTERVAL {idle_ms} MILLISECONDS")
    gaps = nxt.where(F.col(f"next_{arrival}") > after)
    return gaps.withColumn("idle_from", after).withColumn("idle_until", F.col(f"next_{arrival}"))


def unanswered_timers(df: DataFrame, answers: DataFrame, keys: Sequence[str], time_ms: str, timeout_ms: int) -> DataFrame:
    """Timers of ``df`` that no row of ``answers`` cancels.

    Each row sets a timer for its key, ``timeout_ms`` after its own time; rows
    equal in key and time share it. It fires unless a row of ``answers`` with
    that key comes at the row's time or later, but before the timer. Returns
    ``keys``, ``time_ms`` and ``timer_ms``.
    """
    # Seen from the end, the next answer is the last one before the row.
    rows, given = [side.select(*keys, (-F.col(time_ms)).alias("_back"), F.lit(0).alias("_one")) for side in (df, answers)]
    blocks = block_plan(rows.select("_back").union(given.select("_back")), "_back")
    met = last_before_join(with_blocks(rows, "_back", blocks), given, keys, "_back", "_one", ["_back"], "_next", blocks=blocks)
    missing = F.col("_next_back").isNull() | (F.col("_back") - F.col("_next_back") >= timeout_ms)
    # Equal timers find the same answer and have one block: with it among the columns they are told apart where they are.
    copy = F.row_number().over(Window.partitionBy(*keys, BLOCK, "_back").orderBy("_one"))
    fired = met.where(missing).select(*keys, "_back", copy.alias("_copy")).where(F.col("_copy") == 1)
    return fired.select(*keys, (-F.col("_back")).alias(time_ms), (-F.col("_back") + timeout_ms).alias("timer_ms"))
