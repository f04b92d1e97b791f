"""Processing-time, sliding, unkeyed and session windows over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.windows import gap_sessions, sliding_maximum, sliding_windows, time_windows, window_samples
from sluice.plans.common import readings, streamed_lines
from sluice.plans.lateness import PARSED_LINES_SQL

GAP_MS = 10_000


def _n_and_sum():
    return [F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")]


def _mergeable_n_and_sum():
    return {"n": ("count", F.lit(1)), "vc_sum": ("sum", F.col("vc").cast("bigint"))}


def window_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and vc sum per sensor in 10 s arrival-time windows every 2 s."""
    r = readings(spark, root).select("id", "arrival_ts", "vc")
    return sliding_windows(r, ["id"], "arrival_ts", 10, 2, _mergeable_n_and_sum())


def past_hour_peaks(spark: SparkSession, root: str, size_s: int = 3600, slide_s: int = 10) -> DataFrame:
    """Every ten seconds, the highest vc that each sensor sent in the past hour."""
    measured = readings(spark, root).where(F.col("vc").isNotNull())
    return sliding_maximum(measured, ["id"], "arrival_ts", "vc", size_s, slide_s).withColumnRenamed("vc", "vc_max")


def window_reading_samples(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five readings of every 10 s arrival-time window, drawn at random but always the same."""
    found = window_samples(readings(spark, root), "arrival_ts", "10 seconds", k, "seq")
    return found.select("window_start", "n", "seq", "id", "ts", "vc")


def window_all_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and vc sum of all readings per 10 s arrival-time window."""
    r = readings(spark, root).select("arrival_ts", "vc")
    return time_windows(r, [], "arrival_ts", "10 seconds", _n_and_sum())


def window_session_counts(spark: SparkSession, root: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Per sensor, arrival-time sessions split by more than 10 s of silence."""
    r = readings(spark, root).select("seq", "id", "arrival_ts", "vc")
    s = gap_sessions(r, ["id"], "arrival_ts", "seq", gap_ms, _mergeable_n_and_sum())
    return s.select("id", F.timestamp_micros("session_start_us").alias("session_start"),
                    F.timestamp_micros(F.col("session_last_us") + F.lit(gap_ms * 1000))
                    .alias("session_end"), "n", "vc_sum")


def session_windows_event_time(spark: SparkSession, root: str,
                               gap_ms: int = GAP_MS) -> DataFrame:
    """Per sensor, event-time sessions split by gaps of more than 10 s."""
    r = readings(spark, root).select("seq", "id", "ts", "vc")
    s = gap_sessions(r, ["id"], "ts", "seq", gap_ms, _mergeable_n_and_sum())
    return s.select("id", F.timestamp_micros("session_start_us").alias("session_start"),
                    F.timestamp_micros(F.col("session_last_us") + F.lit(gap_ms * 1000))
                    .alias("session_end"), "n", "vc_sum")


def processing_window_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s arrival window: last-arrived ts and the vc sum."""
    p = streamed_lines(spark, root).select("seq", "id", "arrival_ts", "ts", "vc")
    return time_windows(p, ["id"], "arrival_ts", "10 seconds", [
        F.max_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])


def processing_window_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 10 s arrival window: the vc sum rendered as text."""
    p = streamed_lines(spark, root).select("id", "arrival_ts", "vc")
    return time_windows(p, ["id"], "arrival_ts", "10 seconds", [
        F.sum(F.col("vc").cast("bigint")).cast("string").alias("result")])


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

_US10 = 10_000_000
_US2 = 2_000_000

WINDOW_SLIDING_COUNTS_SQL = f"""
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + {_US10}) AS window_end,
       count(*) AS n, sum(vc::BIGINT) AS vc_sum
FROM (SELECT id, vc, epoch_us(arrival_ts) - epoch_us(arrival_ts) % {_US2} - k * {_US2} AS s
      FROM readings, range(5) AS r(k))
GROUP BY id, s
"""

WINDOW_ALL_COUNTS_SQL = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + {_US10}) AS window_end,
       count(*) AS n, sum(vc::BIGINT) AS vc_sum
FROM (SELECT vc, epoch_us(arrival_ts) - epoch_us(arrival_ts) % {_US10} AS s FROM readings)
GROUP BY s
"""

_SESSIONS = """
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + {gap}) AS session_end,
       count(*) AS n, sum(vc::BIGINT) AS vc_sum
FROM (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT id, seq, vc, t,
                   CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) <= {gap}
                        THEN 0 ELSE 1 END AS st
            FROM (SELECT id, seq, vc, {t} AS t FROM readings)))
GROUP BY id, sid
"""

WINDOW_SESSION_COUNTS_SQL = _SESSIONS.format(gap=_US10, t="epoch_us(arrival_ts)")
SESSION_WINDOWS_EVENT_TIME_SQL = _SESSIONS.format(gap=_US10, t="ts * 1000")

PROCESSING_WINDOW_REDUCE_SQL = f"""
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + {_US10}) AS window_end,
       arg_max(ts, seq) AS ts, sum(vc::BIGINT) AS vc_sum
FROM (SELECT *, epoch_us(arrival_ts) - epoch_us(arrival_ts) % {_US10} AS s
      FROM ({PARSED_LINES_SQL}))
GROUP BY id, s
"""

PROCESSING_WINDOW_AGGREGATE_SQL = f"""
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + {_US10}) AS window_end,
       sum(vc::BIGINT)::VARCHAR AS result
FROM (SELECT *, epoch_us(arrival_ts) - epoch_us(arrival_ts) % {_US10} AS s
      FROM ({PARSED_LINES_SQL}))
GROUP BY id, s
"""

PAST_HOUR_PEAKS_SQL = """
SELECT id, make_timestamp(s * 10000000) AS window_start, make_timestamp((s + 360) * 10000000) AS window_end, max(vc) AS vc_max
FROM (SELECT id, vc, unnest(range(p - 359, p + 1)) AS s
      FROM (SELECT id, epoch_us(arrival_ts) // 10000000 AS p, max(vc) AS vc FROM readings WHERE vc IS NOT NULL GROUP BY 1, 2))
GROUP BY id, s
"""
