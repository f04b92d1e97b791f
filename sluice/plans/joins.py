"""Readings joined to markers by sensor and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import millis_to_ts
from sluice.operators.joins import interval_join, interval_totals, last_before_join, window_join
from sluice.operators.scan import prefix_scan
from sluice.plans.common import readings
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

JOIN_WINDOW_MS = 5_000
BOUND_MS = 2_000

PAIR_COLS = ["id", "left_seq", "right_seq", "left_ts", "right_ts", "payload"]


def _left(df: DataFrame) -> DataFrame:
    return df.select("id", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"))


def _right(df: DataFrame) -> DataFrame:
    return df.select("id", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"),
                     "payload")


def window_join_markers(spark: SparkSession, root: str,
                        size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Every reading paired with every marker of its sensor in the same 5 s window."""
    left = _left(readings(spark, root))
    right = _right(read_table(spark, root, "markers"))
    j = window_join(left, right, ["id"], "left_ts", "right_ts", size_ms)
    return j.select("id", millis_to_ts("window_start_ms").alias("window_start"),
                    "left_seq", "right_seq", "left_ts", "right_ts", "payload")


def interval_join_markers(spark: SparkSession, root: str,
                          bound_ms: int = BOUND_MS) -> DataFrame:
    """Every reading paired with every marker of its sensor within +-2 s."""
    left = _left(readings(spark, root))
    right = _right(read_table(spark, root, "markers"))
    return interval_join(left, right, ["id"], "left_ts", "right_ts",
                         -bound_ms, bound_ms).select(*PAIR_COLS)


def readings_with_last_marker(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the sensor's marker that was in force at its event time."""
    left = readings(spark, root).select("seq", "id", "ts", "vc")
    right = read_table(spark, root, "markers").select("seq", "id", "ts", "payload")
    found = last_before_join(left, right, ["id"], "ts", "seq", ["seq", "ts", "payload"], "marker_")
    return found.withColumnRenamed("marker_payload", "payload")


def readings_with_marker_activity(spark: SparkSession, root: str, bound_ms: int = BOUND_MS) -> DataFrame:
    """Every reading with the number, payload sum and largest payload of its sensor's markers within 2 s."""
    found = interval_totals(readings(spark, root).select("seq", "id", "ts"), read_table(spark, root, "markers"),
                            ["id"], "ts", "payload", -bound_ms, bound_ms)
    return found.withColumnRenamed("n", "n_markers")


def joint_watermark_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Readings (side 0) and markers (side 1) in one arrival order, flagged late.

    Each side's watermark is the largest event time of its earlier rows
    minus 1 ms; a row is late when it is behind the smaller of the two
    (which exists once both sides have had a row).
    """
    r = readings(spark, root).select(F.lit(0).alias("side"), "seq", "id", "ts", "arrival_ts",
                                     F.lit(None).cast("int").alias("payload"))
    m = read_table(spark, root, "markers").select(F.lit(1).alias("side"), "seq", "id", "ts",
                                                  "arrival_ts", "payload")
    both = r.unionByName(m)
    scanned = prefix_scan(both, [], ["arrival_ts", "side", "seq"], {
        "_lmax": ("max", F.when(F.col("side") == 0, F.col("ts"))),
        "_rmax": ("max", F.when(F.col("side") == 1, F.col("ts")))}, inclusive=False)
    joint = F.when(F.col("_lmax").isNotNull() & F.col("_rmax").isNotNull(),
                   F.least(F.col("_lmax"), F.col("_rmax")) - F.lit(1))
    return scanned.select("side", "seq", "id", "ts", "arrival_ts", "payload",
                          joint.alias("wm_before"),
                          F.coalesce(F.col("ts") < joint, F.lit(False)).alias("late"))


def interval_join_with_late(spark: SparkSession, root: str, bound_ms: int = BOUND_MS):
    """``(pairs, left_late, right_late)`` of the late-aware interval join.

    The flagged rows are stored once, late ones of each side in a folder of
    their own, and all three results are read from there.
    """
    flagged = joint_watermark_lateness(spark, root)
    path = new_run_dir(spark, "interval_join")
    flagged.write.partitionBy("side", "late").parquet(path)
    flagged = spark.read.schema(flagged.schema).parquet(path)
    on_time = flagged.where(~F.col("late"))
    left = _left(on_time.where(F.col("side") == 0))
    right = _right(on_time.where(F.col("side") == 1))
    pairs = interval_join(left, right, ["id"], "left_ts", "right_ts",
                          -bound_ms, bound_ms).select(*PAIR_COLS)
    late = flagged.where(F.col("late"))
    left_late = late.where(F.col("side") == 0).select("seq", "id", "ts", "wm_before")
    right_late = late.where(F.col("side") == 1).select("seq", "id", "ts", "payload", "wm_before")
    return pairs, left_late, right_late


def interval_join_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Interval-join pairs of the rows not behind the joint watermark."""
    return interval_join_with_late(spark, root)[0]


def interval_join_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Left late output: readings behind the joint watermark."""
    return interval_join_with_late(spark, root)[1]


def interval_join_late_markers(spark: SparkSession, root: str) -> DataFrame:
    """Right late output: markers behind the joint watermark."""
    return interval_join_with_late(spark, root)[2]


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

WINDOW_JOIN_MARKERS_SQL = f"""
SELECT l.id, make_timestamp((l.ts - l.ts % {JOIN_WINDOW_MS}) * 1000) AS window_start,
       l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts, r.payload
FROM readings l JOIN markers r
  ON l.id = r.id AND l.ts - l.ts % {JOIN_WINDOW_MS} = r.ts - r.ts % {JOIN_WINDOW_MS}
"""

INTERVAL_JOIN_MARKERS_SQL = f"""
SELECT l.id, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts, r.payload
FROM readings l JOIN markers r
  ON l.id = r.id AND r.ts BETWEEN l.ts - {BOUND_MS} AND l.ts + {BOUND_MS}
"""

READINGS_WITH_LAST_MARKER_SQL = """
SELECT l.seq, l.id, l.ts, l.vc, m.m.seq AS marker_seq, m.m.ts AS marker_ts, m.m.payload AS payload
FROM readings l LEFT JOIN (
  SELECT l.seq, max({'ts': r.ts, 'seq': r.seq, 'payload': r.payload}) AS m
  FROM readings l JOIN markers r ON l.id = r.id AND r.ts <= l.ts GROUP BY l.seq) m USING (seq)
"""

INTERVAL_JOIN_LATE_ROWS_SQL = f"""
WITH u AS (
  SELECT 0 AS side, seq, id, ts, arrival_ts, NULL::INTEGER AS payload FROM readings
  UNION ALL SELECT 1, seq, id, ts, arrival_ts, payload FROM markers),
w AS (
  SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER o AS lm,
            max(CASE WHEN side = 1 THEN ts END) OVER o AS rm
  FROM u WINDOW o AS (ORDER BY arrival_ts, side, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT * FROM w WHERE lm IS NULL OR rm IS NULL OR ts >= least(lm, rm) - 1)
SELECT l.id, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts, r.payload
FROM (SELECT * FROM k WHERE side = 0) l JOIN (SELECT * FROM k WHERE side = 1) r
  ON l.id = r.id AND r.ts BETWEEN l.ts - {BOUND_MS} AND l.ts + {BOUND_MS}
"""

_JOINT_LATE = """
WITH u AS (
  SELECT 0 AS side, seq, id, ts, arrival_ts, NULL::INTEGER AS payload FROM readings
  UNION ALL SELECT 1, seq, id, ts, arrival_ts, payload FROM markers),
w AS (
  SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER o AS lm,
            max(CASE WHEN side = 1 THEN ts END) OVER o AS rm
  FROM u WINDOW o AS (ORDER BY arrival_ts, side, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, least(lm, rm) - 1 AS wm FROM w
WHERE lm IS NOT NULL AND rm IS NOT NULL AND ts < least(lm, rm) - 1
"""

INTERVAL_JOIN_LATE_READINGS_SQL = f"SELECT seq, id, ts, wm FROM ({_JOINT_LATE}) WHERE side = 0"
INTERVAL_JOIN_LATE_MARKERS_SQL = f"SELECT seq, id, ts, payload, wm FROM ({_JOINT_LATE}) WHERE side = 1"

READINGS_WITH_MARKER_ACTIVITY_SQL = f"""
SELECT r.seq, r.id, r.ts, count(m.seq) AS n_markers, sum(m.payload)::BIGINT AS payload_sum, max(m.payload) AS payload_max
FROM readings r LEFT JOIN markers m ON m.id = r.id AND m.ts BETWEEN r.ts - {BOUND_MS} AND r.ts + {BOUND_MS}
GROUP BY ALL
"""
