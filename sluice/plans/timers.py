"""Timers, silence alerts and idle feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import millis_to_ts
from sluice.operators.eventtime import drop_closed_windows, with_tumbling_window, with_watermark_columns
from sluice.operators.timers import event_time_timer_firings, idle_spans, processing_timer_firings, unanswered_timers
from sluice.plans.common import readings
from sluice.plans.lateness import DELAY_MS, PARSED_LINES_SQL, line_blocks, line_readings
from sluice.plans.transforms import parsed_numbers
from sluice.sources.tables import read_table

TIMER_OFFSET_MS = 5_000
SILENCE_MS = 5_000
IDLE_MS = 5_000
WINDOW_MS = 10_000


def keyed_event_timers(spark: SparkSession, root: str, offset_ms: int = TIMER_OFFSET_MS,
                       delay_ms: int = DELAY_MS, lines: DataFrame | None = None) -> DataFrame:
    """Per sensor, an event-time timer 5 s after each reading, and its firings."""
    src = (lines if lines is not None else line_readings(spark, root)).select(
        "seq", "id", "event_ms")
    return event_time_timer_firings(src, key="id", order="seq", event_ms="event_ms",
                                    timer_ms=F.col("event_ms") + F.lit(offset_ms),
                                    delay_ms=delay_ms, blocks=line_blocks(spark, root, lines))


def unanswered_readings(spark: SparkSession, root: str, timeout_ms: int = TIMER_OFFSET_MS) -> DataFrame:
    """Readings that no marker of their sensor answers within 5 s of event time."""
    return unanswered_timers(readings(spark, root), read_table(spark, root, "markers"), ["id"], "ts", timeout_ms)


def sensor_silence_alerts(spark: SparkSession, root: str,
                          silence_ms: int = SILENCE_MS) -> DataFrame:
    """Alerts for sensors silent for 5 s of processing time."""
    r = readings(spark, root).select("seq", "id", "arrival_ts")
    fired = processing_timer_firings(r, ["id"], "arrival_ts", "seq", silence_ms)
    return fired.select("id", F.col("seq").alias("last_seq"), "alert_ts")


def idle_feed_spans(spark: SparkSession, root: str, idle_ms: int = IDLE_MS) -> DataFrame:
    """Spans in which a feed sent nothing for more than 5 s."""
    r = readings(spark, root).select("seq", "feed", "arrival_ts")
    spans = idle_spans(r, ["feed"], "arrival_ts", "seq", idle_ms)
    return spans.select("feed", F.col("seq").alias("last_seq"), "idle_from", "idle_until")


def idle_feed_window_counts(spark: SparkSession, root: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Numbers keyed by parity and counted per 10 s event-time window.

    Event time is the number in seconds.  All feeds are merged before one
    watermark (no disorder allowance), so a silent feed cannot hold event
    time back: the watermark a row sees is the largest event time of all
    earlier rows of every feed, minus 1 ms.  Rows for windows that closed
    are dropped; end of input closes every window.
    """
    p = parsed_numbers(spark, root).select(
        "seq", F.col("value"), (F.col("value") % 2).alias("key"),
        (F.col("value").cast("bigint") * F.lit(1000)).alias("event_ms"))
    m = with_tumbling_window(with_watermark_columns(p, ["seq"], "event_ms", 0, after=None),
                             "event_ms", size_ms)
    kept = drop_closed_windows(m, "wm_before", "window_end_ms")
    out = kept.groupBy("key", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("n"))
    return out.select("key", millis_to_ts("window_start_ms").alias("window_start"),
                      millis_to_ts("window_end_ms").alias("window_end"), "n")


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

SENSOR_SILENCE_ALERTS_SQL = f"""
SELECT id, seq AS last_seq, arrival_ts + INTERVAL {SILENCE_MS} MILLISECOND AS alert_ts FROM (
  SELECT id, seq, arrival_ts,
         lead(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS nxt
  FROM readings)
WHERE nxt IS NULL OR nxt >= arrival_ts + INTERVAL {SILENCE_MS} MILLISECOND
"""

IDLE_FEED_SPANS_SQL = f"""
SELECT feed, seq AS last_seq, arrival_ts + INTERVAL {IDLE_MS} MILLISECOND AS idle_from,
       nxt AS idle_until FROM (
  SELECT feed, seq, arrival_ts,
         lead(arrival_ts) OVER (PARTITION BY feed ORDER BY arrival_ts, seq) AS nxt
  FROM readings)
WHERE nxt > arrival_ts + INTERVAL {IDLE_MS} MILLISECOND
"""

# For each registration, the first row whose watermark reaches the timer,
# found with an as-of join on the (non-decreasing) watermark.
KEYED_EVENT_TIMERS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
m AS (SELECT seq, max(e) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - {DELAY_MS + 1} AS wa FROM p),
w AS (SELECT seq, wa, wa > coalesce(lag(wa) OVER (ORDER BY seq), wa - 1) AS rises FROM m),
n AS (SELECT seq, min(CASE WHEN rises THEN seq END)
        OVER (ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_rise FROM w),
a AS (SELECT wa, min(seq) AS j FROM w GROUP BY wa),
s AS (SELECT wa, min(j) OVER (ORDER BY wa DESC ROWS UNBOUNDED PRECEDING) AS j FROM a),
r AS (SELECT id, seq, e + {TIMER_OFFSET_MS} AS t, next_rise FROM p JOIN n USING (seq))
SELECT DISTINCT r.id, r.t AS timer_ms,
       CASE WHEN s.j >= r.seq THEN s.j WHEN s.j < r.seq THEN r.next_rise END AS fired_seq
FROM r ASOF LEFT JOIN s ON s.wa >= r.t
"""

UNANSWERED_READINGS_SQL = f"""
SELECT DISTINCT id, ts, ts + {TIMER_OFFSET_MS} AS timer_ms FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM markers m WHERE m.id = r.id AND m.ts >= r.ts AND m.ts < r.ts + {TIMER_OFFSET_MS})
"""
