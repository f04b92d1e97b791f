"""Event time, watermarks and late data on bounded inputs.

A stream job publishes a watermark ``max(event time seen) - delay - 1 ms``
and closes the window ``[start, end)`` once the watermark reaches
``end - 1``.  On a stored table the same decisions are made exactly, per
row: ``wm_before`` is the watermark in force when the row arrives (from the
rows before it in arrival order), computed by a blocked prefix maximum so
no single task sorts the whole table.

Lateness is about the window, not the row: a row behind the watermark is
still on time while its window is open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.timefmt import millis_to_ts, window_start_ms
from sluice.operators.scan import prefix_scan

ON_TIME = "on_time"
ACCEPTED_LATE = "accepted_late"
TOO_LATE = "too_late"

#: Timestamps count microseconds in 64 bits, which reach a little further than this.
LATEST_MS = 9_000_000_000_000_000


def with_watermark_columns(df: DataFrame, order: Sequence[str | Column],
                           event_ms: str, delay_ms: int, *,
                           keys: Sequence[str] = (),
                           before: str = "wm_before", after: str | None = "wm_after",
                           blocks: tuple[int, int] | None = None) -> DataFrame:
    """Add the watermark before and after each row, in ``order``.

    ``wm_before`` is the largest ``event_ms`` of earlier rows (per ``keys``
    when given) minus ``delay_ms`` minus 1, null for the first row;
    ``wm_after`` also counts the row itself and never decreases.
    """
    scanned = prefix_scan(df, keys, order, {"_mx": ("max", F.col(event_ms))},
                          inclusive=False, blocks=blocks)
    lag = F.lit(delay_ms + 1)
    cols = [F.col(c) for c in df.columns] + [(F.col("_mx") - lag).alias(before)]
    if after:
        cols.append((F.greatest(F.col("_mx"), F.col(event_ms)) - lag).alias(after))
    return scanned.select(*cols)


def with_tumbling_window(df: DataFrame, event_ms: str, size_ms: int,
                         start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """Add the epoch-aligned window ``[start, end)`` holding ``event_ms``.

    A time beyond :data:`LATEST_MS`, which no timestamp can hold, has no window.
    """
    s = F.when(F.col(event_ms).between(-LATEST_MS, LATEST_MS), window_start_ms(F.col(event_ms), size_ms))
    return df.withColumn(start, s).withColumn(end, s + F.lit(size_ms))


def lateness_class(wm: str | Column, window_end_ms: str | Column,
                   allowed_lateness_ms: int = 0) -> Column:
    """``on_time``, ``accepted_late`` or ``too_late`` for a row's window.

    On time while ``wm < end - 1`` (or no watermark yet); accepted late
    while ``wm < end - 1 + lateness``; too late after that.
    """
    w = F.col(wm) if isinstance(wm, str) else wm
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    close = end - F.lit(1)
    return (F.when(w.isNull() | (w < close), F.lit(ON_TIME))
            .when(w < close + F.lit(allowed_lateness_ms), F.lit(ACCEPTED_LATE))
            .otherwise(F.lit(TOO_LATE)))


def drop_closed_windows(df: DataFrame, wm: str, window_end_ms: str) -> DataFrame:
    """Keep rows that have a window which was still open when they arrived."""
    w, end = F.col(wm), F.col(window_end_ms)
    return df.where(end.isNotNull() & (w.isNull() | (w < end - F.lit(1))))


def window_bounds(start_ms: str = "window_start_ms", end_ms: str = "window_end_ms"):
    """``window_start`` and ``window_end`` as timestamps."""
    return [millis_to_ts(F.col(start_ms)).alias("window_start"),
            millis_to_ts(F.col(end_ms)).alias("window_end")]


def event_time_windows(df: DataFrame, *, order: Sequence[str | Column], event_ms: str,
                       delay_ms: int, size_ms: int, keys: Sequence[str],
                       aggs: Sequence[Column],
                       blocks: tuple[int, int] | None = None) -> DataFrame:
    """Per key and tumbling window, aggregate the rows kept by the watermark.

    Rows arriving after their window closed (``wm_before >= end - 1``) are
    dropped; end of input closes every window.  Returns ``keys``,
    ``window_start_ms``, ``window_end_ms`` and ``aggs``.
    """
    marked = with_watermark_columns(df, order, event_ms, delay_ms, after=None, blocks=blocks)
    windowed = with_tumbling_window(marked, event_ms, size_ms)
    kept = drop_closed_windows(windowed, "wm_before", "window_end_ms")
    return kept.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)


def tick_progress(df: DataFrame, arrival: str, event_ms: str, tick_ms: int,
                  delay_ms: int) -> DataFrame:
    """Watermark published on a processing-time timer of ``tick_ms``.

    One row per tick holding rows: ``tick_ms`` (start, epoch ms), ``n``,
    ``max_event_ms`` (largest event time up to the tick's end),
    ``prev_max_event_ms`` (up to its start) and ``watermark_ms``.  The
    tick table is small (one row per non-empty tick) and its running
    maximum is a blocked scan as well.
    """
    arr_ms = F.unix_millis(F.col(arrival))
    per_tick = (df.select(window_start_ms(arr_ms, tick_ms).alias("tick_ms"),
                          F.col(event_ms).alias("_e"))
                .groupBy("tick_ms")
                .agg(F.count(F.lit(1)).alias("n"), F.max("_e").alias("_tick_max")))
    scanned = prefix_scan(per_tick, [], ["tick_ms"],
                          {"prev_max_event_ms": ("max", F.col("_tick_max"))},
                          inclusive=False)
    mx = F.greatest(F.col("prev_max_event_ms"), F.col("_tick_max"))
    return scanned.select("tick_ms", "n", mx.alias("max_event_ms"), "prev_max_event_ms",
                          (mx - F.lit(delay_ms + 1)).alias("watermark_ms"))
