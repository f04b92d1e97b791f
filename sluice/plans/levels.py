"""What sensors measure: their current levels, sudden jumps and the highest of each window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.eventtime import window_bounds, with_tumbling_window
from sluice.operators.folds import fold_states
from sluice.operators.scan import BLOCK, block_plan, neighbor, prefix_scan, with_blocks
from sluice.plans.common import readings, streamed_lines
from sluice.plans.lateness import PARSED_LINES_SQL, WINDOW_MS
from sluice.session import new_run_dir
from sluice.sources.tables import stream_table
from sluice.streaming.levels import current_levels, sensor_levels_stream

JUMP_LIMIT = 100
TOP = 3
HIGH_LEVEL = 1950
DAY_MICROS = 86_400_000_000
#: Where each alarm state leads after a high and after a low reading. States 0 to 2 are off,
#: after so many high readings in a row; 3 is on, and 4 is on after one low reading.
ON = 3
AFTER_HIGH, AFTER_LOW = [1, 2, 3, 3, 3], [0, 0, 0, 4, 0]


def current_sensor_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor's newest parsed line, from a table that the line feed keeps up to date."""
    run = new_run_dir(spark, "current_sensor_levels")
    sensor_levels_stream(stream_table(spark, root, "sensor_lines"), f"{run}/levels", f"{run}/quarantine",
                         f"{run}/checkpoint").awaitTermination()
    return current_levels(spark, f"{run}/levels")


def level_jump_alerts(spark: SparkSession, root: str, limit: int = JUMP_LIMIT) -> DataFrame:
    """Readings that differ by more than ``limit`` from the sensor's reading before them in event time.

    Re-sent copies count once, and readings without a value not at all.
    """
    measured = readings(spark, root).where(F.col("vc").isNotNull())
    once = measured.groupBy("id", "ts", "vc").agg(F.min("seq").alias("seq"))
    # Blocks sized on the stored column spare a second run of the aggregate.
    paired = neighbor(once, ["id"], ["ts", "seq"], ["seq", "vc"], direction=-1, blocks=block_plan(measured, "ts"))
    change = F.col("vc").cast("bigint") - F.col("prev_vc")
    return paired.select("seq", "id", "ts", "vc", "prev_seq", change.alias("change")).where(F.abs("change") > limit)


def sensor_alarms(spark: SparkSession, root: str, limit: int = HIGH_LEVEL) -> DataFrame:
    """Every alarm of every sensor: on at the third high reading in a row, off at the second low one.

    Readings count in event time, re-sent copies once and those without a value
    not at all. Alarms that are still on have no end.
    """
    measured = readings(spark, root).where(F.col("vc").isNotNull())
    blocks = block_plan(measured, "ts")
    # Copies have one time and so one block: they are dropped in the task that folds it.
    copy = F.row_number().over(Window.partitionBy("id", BLOCK, "ts", "vc").orderBy(F.asc_nulls_last("seq")))
    placed = with_blocks(measured.select("id", "ts", "vc", "seq"), "ts", blocks).repartition("id", BLOCK)
    once = placed.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")
    step = F.when(F.col("vc") > limit, F.lit(AFTER_HIGH)).otherwise(F.lit(AFTER_LOW))
    turns = fold_states(once, ["id"], ["ts", "seq"], step, where=lambda before, after: (before >= ON) != (after >= ON))
    # An alarm's end is the sensor's next turn.
    spans = neighbor(turns, ["id"], ["ts", "seq"], ["seq", "ts"], blocks=blocks)
    return spans.where(F.col("state_after") >= ON).select(
        "id", F.col("seq").alias("on_seq"), F.col("ts").alias("on_ts"), F.col("next_seq").alias("off_seq"), F.col("next_ts").alias("off_ts"))


def time_weighted_levels(spark: SparkSession, root: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per sensor and event-time window with readings, the mean level by how long each value was in force.

    A value holds until the sensor's next reading, also from one window into the next.
    """
    measured = readings(spark, root).where(F.col("vc").isNotNull())
    levels = measured.groupBy("id", "ts").agg(F.max(F.struct("seq", "vc"))["vc"].alias("vc"))
    held = with_tumbling_window(neighbor(levels, ["id"], ["ts"], ["ts", "vc"], direction=-1, blocks=block_plan(measured, "ts")),
                                "ts", size_ms)
    # Each reading ends the value before it; the window's last value holds to its end.
    before = F.col("ts") - F.greatest("prev_ts", "window_start_ms")
    before = F.when(F.col("prev_ts").isNotNull(), before).otherwise(0)
    last = F.max(F.struct("ts", "vc"))
    found = held.groupBy("id", "window_start_ms", "window_end_ms").agg(
        F.sum(before).alias("before"), F.sum(before * F.coalesce("prev_vc", F.lit(0))).alias("weighed"), last.alias("last"))
    rest = F.col("window_end_ms") - F.col("last.ts")
    return found.withColumn("covered_ms", F.col("before") + rest).select(
        "id", *window_bounds(), "covered_ms", ((F.col("weighed") + rest * F.col("last.vc")) / F.col("covered_ms")).alias("vc_mean"))


def daily_sensor_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of arrival and sensor: its lines, smallest, median and largest value, and longest silence.

    The lines come from the line ingest, which keeps those that do not parse in
    its quarantine. A day with one line of a sensor has no silence.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / DAY_MICROS).cast("int"))
    lines = streamed_lines(spark, root).select("seq", "id", "vc", "arrival_ts", day.alias("day"))
    spaced = neighbor(lines, ["day", "id"], ["arrival_ts", "seq"], ["arrival_ts"], direction=-1)
    silence = F.max(F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts"))
    report = spaced.groupBy("day", "id").agg(
        F.count("*").alias("n"), F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"),
        F.floor(silence / 1000).alias("silence_ms"))
    # The median from counted values: the one or two that hold the middle places.
    counted = lines.groupBy("day", "id", "vc").agg(F.count("*").alias("equal"))
    placed = prefix_scan(counted, ["day", "id"], ["vc"], {"up_to": ("sum", F.col("equal"))}, blocks=block_plan(lines, "vc"))
    middle = placed.join(report, ["day", "id"]).where(
        (2 * F.col("up_to") >= F.col("n")) & (2 * (F.col("up_to") - F.col("equal")) <= F.col("n")))
    return middle.groupBy("day", "id", "n", "vc_min", "vc_max", "silence_ms").agg(F.avg("vc").alias("vc_median")).select(
        "day", "id", "n", "vc_min", "vc_median", "vc_max", "silence_ms")


def highest_levels_by_window(spark: SparkSession, root: str, size_ms: int = WINDOW_MS, top: int = TOP) -> DataFrame:
    """Per event-time window, the ``top`` sensors by their largest value, equal ones by id."""
    measured = with_tumbling_window(readings(spark, root).where(F.col("vc").isNotNull()), "ts", size_ms)
    levels = measured.groupBy("window_start_ms", "window_end_ms", "id").agg(F.max("vc").alias("level"))
    # The limit on the rank lets every task drop all but its own highest before the shuffle.
    order = Window.partitionBy("window_start_ms", "window_end_ms").orderBy(F.desc("level"), "id")
    ranked = levels.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(*window_bounds(), "rank", "id", "level")


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

CURRENT_SENSOR_LEVELS_SQL = f"""
SELECT id, seq, ts, vc FROM ({PARSED_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
"""

LEVEL_JUMP_ALERTS_SQL = f"""
SELECT seq, id, ts, vc, prev_seq, vc::BIGINT - prev_vc AS change FROM (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(vc) OVER w AS prev_vc
  FROM (SELECT id, ts, vc, min(seq) AS seq FROM readings WHERE vc IS NOT NULL GROUP BY id, ts, vc)
  WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
WHERE abs(vc::BIGINT - prev_vc) > {JUMP_LIMIT}
"""

DAILY_SENSOR_REPORT_SQL = f"""
SELECT day, id, count(*) AS n, min(vc) AS vc_min, median(vc)::DOUBLE AS vc_median, max(vc) AS vc_max,
       max(epoch_us(arrival_ts) - epoch_us(before)) // 1000 AS silence_ms
FROM (SELECT *, arrival_ts::DATE AS day, lag(arrival_ts) OVER (PARTITION BY id, arrival_ts::DATE ORDER BY arrival_ts, seq) AS before
      FROM ({PARSED_LINES_SQL}))
GROUP BY day, id
"""

HIGHEST_LEVELS_BY_WINDOW_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end,
       row_number() OVER (PARTITION BY ws ORDER BY level DESC, id)::INTEGER AS rank, id, level
FROM (SELECT ts - (((ts % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS}) AS ws, id, max(vc) AS level
      FROM readings WHERE vc IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY ws ORDER BY level DESC, id) <= {TOP}
"""

SENSOR_ALARMS_SQL = f"""
WITH runs AS (
  SELECT id, ts, seq, vc > {HIGH_LEVEL} AS high, lag(vc) OVER w > {HIGH_LEVEL} AS high1, lag(vc, 2) OVER w > {HIGH_LEVEL} AS high2
  FROM (SELECT id, ts, vc, min(seq) AS seq FROM readings WHERE vc IS NOT NULL GROUP BY id, ts, vc)
  WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
signs AS (SELECT id, ts, seq, high AS alarm FROM runs WHERE (high AND high1 AND high2) OR (NOT high AND NOT high1)),
turns AS (SELECT * FROM signs QUALIFY alarm != coalesce(lag(alarm) OVER (PARTITION BY id ORDER BY ts, seq), false))
SELECT id, seq AS on_seq, ts AS on_ts, off_seq, off_ts FROM (
  SELECT *, lead(seq) OVER w AS off_seq, lead(ts) OVER w AS off_ts FROM turns WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
WHERE alarm
"""

TIME_WEIGHTED_LEVELS_SQL = f"""
WITH levels AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM readings WHERE vc IS NOT NULL GROUP BY id, ts),
spans AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts), {1 << 62}) AS until FROM levels),
windows AS (SELECT DISTINCT id, ts - (((ts % {WINDOW_MS}) + {WINDOW_MS}) % {WINDOW_MS}) AS ws FROM levels),
parts AS (SELECT w.id, ws, vc, least(until, ws + {WINDOW_MS}) - greatest(ts, ws) AS ms
          FROM windows w JOIN spans s ON s.id = w.id AND s.ts < ws + {WINDOW_MS} AND s.until > ws)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {WINDOW_MS}) * 1000) AS window_end,
       sum(ms)::BIGINT AS covered_ms, sum(vc::HUGEINT * ms)::DOUBLE / sum(ms)::DOUBLE AS vc_mean
FROM parts GROUP BY id, ws
"""
