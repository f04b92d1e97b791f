"""Event-time windows, watermarks and late data over stored readings.

Each job reproduces, row for row, what a streaming job with a
bounded-disorder watermark decides: which rows are kept, which windows fire,
which rows are too late.  The watermark a row sees is computed from all
earlier rows by a blocked prefix maximum (see ``sluice.operators.scan``),
so the work is spread over the cluster even though it follows one global
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import MILLIS_PATTERN, millis_to_ts, utc_text_ms, window_start_ms
from sluice.operators.eventtime import (
    ACCEPTED_LATE, ON_TIME, TOO_LATE, drop_closed_windows, event_time_windows,
    lateness_class, tick_progress, window_bounds, with_tumbling_window,
    with_watermark_columns)
from sluice.operators.scan import block_plan
from sluice.plans.common import readings, streamed_lines, with_line_event_ms
from sluice.sources.tables import read_table

WINDOW_MS = 10_000
DELAY_MS = 3_000
LATENESS_MS = 2_000
TICK_MS = 100


def lateness_audit(spark: SparkSession, root: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Watermark before and after every reading and how far behind it arrived."""
    r = readings(spark, root).select("seq", "id", "ts")
    m = with_watermark_columns(r, ["seq"], "ts", delay_ms)
    return m.select("seq", "id", "ts", "wm_before", "wm_after",
                    (F.col("wm_before") - F.col("ts")).alias("lag_ms"))


def window_counts_monotonic(spark: SparkSession, root: str,
                            size_ms: int = WINDOW_MS) -> DataFrame:
    """Readings per sensor and window under a watermark with no disorder allowance."""
    r = readings(spark, root).select("seq", "id", "ts")
    out = event_time_windows(r, order=["seq"], event_ms="ts", delay_ms=0, size_ms=size_ms,
                             keys=["id"], aggs=[F.count(F.lit(1)).alias("n")])
    return out.select("id", *window_bounds(), "n")


def window_reduce_event_time(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                             delay_ms: int = DELAY_MS) -> DataFrame:
    """Per sensor and window: kept rows, last-arrived ts and the vc sum."""
    r = readings(spark, root).select("seq", "id", "ts", "vc")
    out = event_time_windows(
        r, order=["seq"], event_ms="ts", delay_ms=delay_ms, size_ms=size_ms, keys=["id"],
        aggs=[F.count(F.lit(1)).alias("n"), F.max_by("ts", "seq").alias("last_ts"),
              F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    return out.select("id", *window_bounds(), "n", "last_ts", "vc_sum")


def window_process_report(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                          delay_ms: int = DELAY_MS) -> DataFrame:
    """Per sensor and window: formatted bounds and the number of kept readings."""
    r = readings(spark, root).select("seq", "id", "ts")
    out = event_time_windows(r, order=["seq"], event_ms="ts", delay_ms=delay_ms,
                             size_ms=size_ms, keys=["id"],
                             aggs=[F.count(F.lit(1)).alias("n")])
    return out.select("id", utc_text_ms("window_start_ms", MILLIS_PATTERN).alias("start_text"),
                      utc_text_ms("window_end_ms", MILLIS_PATTERN).alias("end_text"), "n")


def classified_readings(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                        delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Readings with ``wm_before``, their window and their lateness class."""
    r = readings(spark, root).select("seq", "id", "ts", "vc")
    m = with_tumbling_window(with_watermark_columns(r, ["seq"], "ts", delay_ms, after=None),
                             "ts", size_ms)
    return m.withColumn("class", lateness_class("wm_before", "window_end_ms", lateness_ms))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """The side output of readings too late even for the allowed lateness."""
    c = classified_readings(spark, root)
    return c.where(F.col("class") == TOO_LATE).select(
        "seq", "id", "ts", "vc", "wm_before",
        millis_to_ts("window_start_ms").alias("window_start"))


def late_rate_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings on time, accepted late and too late."""
    c = classified_readings(spark, root)
    cls = F.col("class")
    return c.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(cls == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(cls == ACCEPTED_LATE, 1)).alias("accepted_late"),
        F.count(F.when(cls == TOO_LATE, 1)).alias("too_late"))


def event_time_progress(spark: SparkSession, root: str, tick_ms: int = TICK_MS,
                        delay_ms: int = DELAY_MS) -> DataFrame:
    """The watermark published at each processing-time tick."""
    r = readings(spark, root).select("arrival_ts", "ts")
    t = tick_progress(r, "arrival_ts", "ts", tick_ms, delay_ms)
    return t.select(millis_to_ts("tick_ms").alias("tick_start"), "n", "max_event_ms",
                    "watermark_ms")


def disorder_by_feed(spark: SparkSession, root: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per feed: readings behind the feed's own watermark and the largest lag."""
    r = readings(spark, root).select("seq", "feed", "ts")
    m = with_watermark_columns(r, ["seq"], "ts", delay_ms, keys=["feed"], after=None)
    w = F.col("wm_before")
    return m.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(w.isNotNull() & (F.col("ts") <= w), 1)).alias("behind"),
        F.max(w - F.col("ts")).alias("max_lag_ms"))


# -- jobs over raw sensor lines ------------------------------------------------

def line_readings(spark: SparkSession, root: str) -> DataFrame:
    """Sensor lines read by the stream ingest, with ``event_ms = ts + 1000``."""
    return with_line_event_ms(streamed_lines(spark, root))


def line_blocks(spark: SparkSession, root: str, lines: DataFrame | None) -> tuple[int, int] | None:
    """Scan blocks sized on the raw line table's ``seq``.

    Parsed, de-duplicated lines are a subset of the raw lines, so blocks
    sized on the raw column are valid and cost one pass over one column
    instead of repeating the de-duplication shuffle.
    """
    if lines is not None:
        return None
    return block_plan(read_table(spark, root, "sensor_lines"), "seq")


def sensor_window_counts(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                         delay_ms: int = DELAY_MS, lines: DataFrame | None = None) -> DataFrame:
    """Readings per sensor and event-time window; rows of closed windows dropped."""
    src = lines if lines is not None else line_readings(spark, root)
    out = event_time_windows(src.select("seq", "id", "event_ms"), order=["seq"],
                             event_ms="event_ms", delay_ms=delay_ms, size_ms=size_ms,
                             keys=["id"], aggs=[F.count(F.lit(1)).alias("n")],
                             blocks=line_blocks(spark, root, lines))
    return out.select("id", *window_bounds(), "n")


def window_firings(src: DataFrame, *, size_ms: int, delay_ms: int, lateness_ms: int,
                   blocks: tuple[int, int] | None = None):
    """Window firings with allowed lateness, and the too-late rows.

    A window with on-time rows fires once (firing 0) with their count; its
    k-th accepted late row (in arrival order) fires it again with the count
    grown by k.  Returns ``(firings, too_late_rows)``.
    """
    m = with_tumbling_window(
        with_watermark_columns(src, ["seq"], "event_ms", delay_ms, after=None, blocks=blocks),
        "event_ms", size_ms)
    m = m.where(F.col("window_end_ms").isNotNull()).withColumn(
        "class", lateness_class("wm_before", "window_end_ms", lateness_ms))
    win = ["id", "window_start_ms", "window_end_ms"]
    counted = m.where(F.col("class") != TOO_LATE).groupBy(*win).agg(
        F.count_if(F.col("class") == ON_TIME).alias("on_n"),
        F.count_if(F.col("class") == ACCEPTED_LATE).alias("late_n"))
    # a window without on-time rows has no firing 0
    numbers = F.sequence(F.when(F.col("on_n") > 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint"), F.col("late_n"))
    firings = counted.select(*win, "on_n", F.explode(numbers).alias("firing")).select(
        *win, F.col("firing").cast("int").alias("firing"), (F.col("on_n") + F.col("firing")).alias("n"))
    too_late = m.where(F.col("class") == TOO_LATE).drop("class")
    return firings, too_late


def sensor_window_counts_lateness(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                                  delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                                  lines: DataFrame | None = None) -> DataFrame:
    """Window counts that re-fire on accepted late rows (too-late rows diverted)."""
    src = lines if lines is not None else line_readings(spark, root)
    firings, _ = window_firings(src.select("seq", "id", "ts", "vc", "event_ms"),
                                size_ms=size_ms, delay_ms=delay_ms, lateness_ms=lateness_ms,
                                blocks=line_blocks(spark, root, lines))
    return firings.select("id", *window_bounds(), F.col("firing").cast("int"), "n")


def sensor_window_too_late(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                           delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                           lines: DataFrame | None = None) -> DataFrame:
    """Side output of :func:`sensor_window_counts_lateness`: seq, id, ts, vc."""
    src = lines if lines is not None else line_readings(spark, root)
    _, too_late = window_firings(src.select("seq", "id", "ts", "vc", "event_ms"),
                                 size_ms=size_ms, delay_ms=delay_ms, lateness_ms=lateness_ms,
                                 blocks=line_blocks(spark, root, lines))
    return too_late.select("seq", "id", "ts", "vc")


def sensor_window_counts_periodic(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                                  delay_ms: int = DELAY_MS, tick_ms: int = TICK_MS,
                                  lines: DataFrame | None = None) -> DataFrame:
    """Window counts when the watermark is only published every ``tick_ms``.

    A row sees the watermark of the last tick boundary at or before its
    arrival: built from rows that arrived before that boundary.
    """
    src = (lines if lines is not None else line_readings(spark, root)).select(
        "seq", "id", "arrival_ts", "event_ms")
    ticks = tick_progress(src, "arrival_ts", "event_ms", tick_ms, delay_ms).select(
        "tick_ms", (F.col("prev_max_event_ms") - F.lit(delay_ms + 1)).alias("wm_before"))
    rows = src.withColumn("tick_ms", window_start_ms(F.unix_millis("arrival_ts"), tick_ms))
    marked = with_tumbling_window(rows.join(ticks, on="tick_ms", how="left"),
                                  "event_ms", size_ms)
    kept = drop_closed_windows(marked, "wm_before", "window_end_ms")
    out = kept.groupBy("id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n"))
    return out.select("id", *window_bounds(), "n")


def window_count_corrections(spark: SparkSession, root: str, size_ms: int = WINDOW_MS,
                             delay_ms: int = DELAY_MS, lines: DataFrame | None = None) -> DataFrame:
    """Windows whose published count missed late lines, with that count and the complete one."""
    src = (lines if lines is not None else line_readings(spark, root)).select("seq", "id", "event_ms")
    m = with_tumbling_window(
        with_watermark_columns(src, ["seq"], "event_ms", delay_ms, after=None,
                               blocks=line_blocks(spark, root, lines)), "event_ms", size_ms).where(
        F.col("window_end_ms").isNotNull())
    on_time = lateness_class("wm_before", "window_end_ms") == ON_TIME
    counted = m.groupBy("id", "window_start_ms", "window_end_ms").agg(
        F.count_if(on_time).alias("n_published"), F.count(F.lit(1)).alias("n_complete"))
    return counted.where(F.col("n_published") < F.col("n_complete")).select(
        "id", *window_bounds(), "n_published", "n_complete")


def keyed_process_context(spark: SparkSession, root: str, delay_ms: int = DELAY_MS,
                          lines: DataFrame | None = None) -> DataFrame:
    """Key, event time and the watermark in force for every parsed line."""
    src = (lines if lines is not None else line_readings(spark, root)).select(
        "seq", "id", "event_ms")
    m = with_watermark_columns(src, ["seq"], "event_ms", delay_ms, after=None,
                               blocks=line_blocks(spark, root, lines))
    return m.select("seq", "id", "event_ms", F.col("wm_before").alias("watermark_ms"))


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

_WM_READINGS = """
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - {lag} AS w,
         ts - (((ts % {size}) + {size}) % {size}) AS ws
  FROM readings
"""

WINDOW_COUNTS_MONOTONIC_SQL = f"""
WITH m AS ({_WM_READINGS.format(lag=1, size=WINDOW_MS)})
SELECT id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end, count(*) AS n
FROM m WHERE w IS NULL OR w < ws + {WINDOW_MS} - 1
GROUP BY id, ws
"""

WINDOW_REDUCE_EVENT_TIME_SQL = f"""
WITH m AS ({_WM_READINGS.format(lag=DELAY_MS + 1, size=WINDOW_MS)})
SELECT id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end, count(*) AS n,
       arg_max(ts, seq) AS last_ts, sum(vc::BIGINT) AS vc_sum
FROM m WHERE w IS NULL OR w < ws + {WINDOW_MS} - 1
GROUP BY id, ws
"""

WINDOW_PROCESS_REPORT_SQL = f"""
WITH m AS ({_WM_READINGS.format(lag=DELAY_MS + 1, size=WINDOW_MS)})
SELECT id, strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S.%g') AS start_text,
       strftime(make_timestamp((ws + {WINDOW_MS}) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS end_text,
       count(*) AS n
FROM m WHERE w IS NULL OR w < ws + {WINDOW_MS} - 1
GROUP BY id, ws
"""

LATENESS_AUDIT_SQL = f"""
SELECT seq, id, ts, wb AS wm_before, wa AS wm_after, wb - ts AS lag_ms FROM (
  SELECT seq, id, ts,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {DELAY_MS + 1} AS wb,
    max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - {DELAY_MS + 1} AS wa
  FROM readings)
"""

_CLASSIFIED = f"""
  SELECT *, CASE WHEN w IS NULL OR w < ws + {WINDOW_MS} - 1 THEN 'on_time'
                 WHEN w < ws + {WINDOW_MS} - 1 + {LATENESS_MS} THEN 'accepted_late'
                 ELSE 'too_late' END AS cls
  FROM ({_WM_READINGS.format(lag=DELAY_MS + 1, size=WINDOW_MS)})
"""

LATE_READINGS_SQL = f"""
SELECT seq, id, ts, vc, w AS wm_before, make_timestamp(ws * 1000) AS window_start
FROM ({_CLASSIFIED}) WHERE cls = 'too_late'
"""

LATE_RATE_BY_SENSOR_SQL = f"""
SELECT id, count(*) AS n, count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'accepted_late') AS accepted_late,
       count(*) FILTER (WHERE cls = 'too_late') AS too_late
FROM ({_CLASSIFIED}) GROUP BY id
"""

EVENT_TIME_PROGRESS_SQL = f"""
WITH t AS (
  SELECT (epoch_us(arrival_ts) // 1000) - (((epoch_us(arrival_ts) // 1000) % {TICK_MS}) + {TICK_MS}) % {TICK_MS} AS tick,
         count(*) AS n, max(ts) AS mx
  FROM readings GROUP BY 1)
SELECT make_timestamp(tick * 1000) AS tick_start, n,
       max(mx) OVER (ORDER BY tick ROWS UNBOUNDED PRECEDING) AS max_event_ms,
       max(mx) OVER (ORDER BY tick ROWS UNBOUNDED PRECEDING) - {DELAY_MS + 1} AS watermark_ms
FROM t
"""

DISORDER_BY_FEED_SQL = f"""
SELECT feed, count(*) AS n, count(*) FILTER (WHERE w IS NOT NULL AND ts <= w) AS behind,
       max(w - ts) AS max_lag_ms
FROM (SELECT feed, ts, max(ts) OVER (PARTITION BY feed ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {DELAY_MS + 1} AS w FROM readings)
GROUP BY feed
"""

# Parsed, de-duplicated sensor lines with event time ts + 1000, in DuckDB.
PARSED_LINES_SQL = """
  SELECT seq, feed, arrival_ts, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts,
         TRY_CAST(f[3] AS INTEGER) AS vc, TRY_CAST(f[2] AS BIGINT) + 1000 AS e
  FROM (SELECT DISTINCT ON (seq) seq, feed, arrival_ts, string_split(value, ',') AS f
        FROM sensor_lines)
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

SENSOR_WINDOW_COUNTS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
m AS (SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - {DELAY_MS + 1} AS w,
             e - (((e % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS}) AS ws FROM p)
SELECT id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end, count(*) AS n
FROM m WHERE w IS NULL OR w < ws + {WINDOW_MS} - 1
GROUP BY id, ws
"""

WINDOW_COUNT_CORRECTIONS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
m AS (SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - {DELAY_MS + 1} AS w,
             e - (((e % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS}) AS ws FROM p)
SELECT id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end,
       count(*) FILTER (WHERE w IS NULL OR w < ws + {WINDOW_MS} - 1) AS n_published, count(*) AS n_complete
FROM m GROUP BY id, ws HAVING count(*) FILTER (WHERE w >= ws + {WINDOW_MS} - 1) > 0
"""

SENSOR_WINDOW_COUNTS_LATENESS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
m AS (SELECT *, CASE WHEN w IS NULL OR w < ws + {WINDOW_MS} - 1 THEN 'on_time'
                     WHEN w < ws + {WINDOW_MS} - 1 + {LATENESS_MS} THEN 'accepted_late'
                     ELSE 'too_late' END AS cls
      FROM (SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - {DELAY_MS + 1} AS w,
                   e - (((e % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS}) AS ws FROM p)),
o AS (SELECT id, ws, count(*) AS n FROM m WHERE cls = 'on_time' GROUP BY id, ws),
l AS (SELECT id, ws, row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS k
      FROM m WHERE cls = 'accepted_late')
SELECT id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end, 0 AS firing, n FROM o
UNION ALL
SELECT l.id, make_timestamp(l.ws * 1000), make_timestamp((l.ws + {WINDOW_MS}) * 1000),
       l.k::INTEGER, coalesce(o.n, 0) + l.k
FROM l LEFT JOIN o ON l.id = o.id AND l.ws = o.ws
"""

SENSOR_WINDOW_COUNTS_PERIODIC_SQL = f"""
WITH p AS (SELECT *, (epoch_us(arrival_ts) // 1000) - (((epoch_us(arrival_ts) // 1000) % {TICK_MS}) + {TICK_MS}) % {TICK_MS} AS tick
           FROM ({PARSED_LINES_SQL})),
t AS (SELECT tick, max(mx) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - {DELAY_MS + 1} AS w
      FROM (SELECT tick, max(e) AS mx FROM p GROUP BY tick)),
m AS (SELECT p.*, t.w, e - (((e % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS}) AS ws
      FROM p JOIN t USING (tick))
SELECT id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end, count(*) AS n
FROM m WHERE w IS NULL OR w < ws + {WINDOW_MS} - 1
GROUP BY id, ws
"""

KEYED_PROCESS_CONTEXT_SQL = f"""
SELECT seq, id, e AS event_ms,
       max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - {DELAY_MS + 1} AS watermark_ms
FROM ({PARSED_LINES_SQL})
"""

SENSOR_WINDOW_TOO_LATE_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT seq, id, ts, vc FROM (
  SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - {DELAY_MS + 1} AS w,
         e - (((e % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS}) AS ws FROM p)
WHERE w >= ws + {WINDOW_MS} - 1 + {LATENESS_MS}
"""
