"""Row-level jobs: projection, filter, flat map, routing, merging, rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import strict_int
from sluice.operators.layout import key_layout, layout_by_value, with_partition_column
from sluice.operators.lifecycle import AddOne, map_with_lifecycle as lifecycle_map
from sluice.operators.routing import (
    flat_map_values, merge_streams, route, split_by_predicates)
from sluice.plans.common import readings
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

READING_COLS = ["seq", "id", "ts", "vc", "feed", "arrival_ts"]


def map_sensor_id(spark: SparkSession, root: str) -> DataFrame:
    """Each reading projected to its sensor id."""
    return readings(spark, root).select("seq", "id")


def filter_sensor_id(spark: SparkSession, root: str, sensor_id: str = "s1") -> DataFrame:
    """The readings of one sensor id (exact comparison, pushed to the scan)."""
    return readings(spark, root).where(F.col("id") == F.lit(sensor_id)).select(*READING_COLS)


def flat_map_readings(spark: SparkSession, root: str) -> DataFrame:
    """s1 gives its vc, s2 gives its ts then its vc, other sensors give nothing."""
    r = readings(spark, root).select("seq", "id", "ts", "vc")
    return flat_map_values(r, [(F.col("id") == "s1", [F.col("vc")]),
                               (F.col("id") == "s2", [F.col("ts"), F.col("vc")])],
                           keep=["seq"])


def key_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Readings hash-partitioned by sensor id, rows unchanged."""
    return key_layout(readings(spark, root).select(*READING_COLS), "id")


def render_readings_text(spark: SparkSession, root: str, label: str = "") -> DataFrame:
    """Each reading as ``WaterSensor{id='..', ts=.., vc=..}``, optionally labelled."""
    r = readings(spark, root)
    line = F.concat(F.lit("WaterSensor{id='"), F.col("id"), F.lit("', ts="),
                    F.col("ts").cast("string"), F.lit(", vc="),
                    F.coalesce(F.col("vc").cast("string"), F.lit("null")), F.lit("}"))
    if label:
        line = F.concat(F.lit(f"{label}> "), line)
    return r.select("seq", line.alias("line"))


def sensor_routes() -> list:
    """Route rules in order: s1 and s2 to their own outputs."""
    return [("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")]


def routed_readings(spark: SparkSession, root: str) -> DataFrame:
    return route(readings(spark, root).select("seq", "id", "ts", "vc"), sensor_routes())


def deliver_separately(df: DataFrame, by: str, path: str) -> None:
    """Write the rows of each value of ``by`` to a folder of their own, ``path/<by>=<value>``."""
    df.write.partitionBy(by).parquet(path)


def read_output(spark: SparkSession, like: DataFrame, path: str) -> DataFrame:
    """What :func:`deliver_separately` wrote, with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(like.columns)


def sensor_side_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered to an output per route, ``s1``, ``s2`` or ``main``, and read back."""
    routed = routed_readings(spark, root)
    path = new_run_dir(spark, "sensor_side_outputs")
    deliver_separately(routed, "route", path)
    return read_output(spark, routed, path)


def parsed_numbers(spark: SparkSession, root: str) -> DataFrame:
    """number_lines rows whose value is a signed 32-bit integer: seq, feed, value."""
    n = read_table(spark, root, "number_lines")
    v = strict_int(F.col("value"), 32)
    return n.select("seq", "feed", "arrival_ts", v.alias("value")).where(F.col("value").isNotNull())


def union_number_streams(spark: SparkSession, root: str) -> DataFrame:
    """readings.vc, markers.payload and parsed number_lines as one bag of ints."""
    r = readings(spark, root).select(F.lit("readings").alias("source"), "seq",
                                     F.col("vc").alias("value"))
    m = read_table(spark, root, "markers").select(F.lit("markers").alias("source"), "seq",
                                                  F.col("payload").alias("value"))
    n = parsed_numbers(spark, root).select(F.lit("number_lines").alias("source"), "seq", "value")
    return merge_streams(r, m, n)


def connect_number_streams(spark: SparkSession, root: str) -> DataFrame:
    """readings.vc as text and number_lines.value unchanged, merged."""
    r = readings(spark, root).select(F.lit("readings").alias("source"), "seq",
                                     F.col("vc").cast("string").alias("value"))
    n = read_table(spark, root, "number_lines").select(
        F.lit("number_lines").alias("source"), "seq", "value")
    return merge_streams(r, n)


def parity_branches() -> dict:
    """Independent remainder tests; ``%`` keeps the dividend's sign."""
    return {"even": F.col("value") % 2 == 0, "odd": F.col("value") % 2 == 1}


def even_odd_split(spark: SparkSession, root: str) -> DataFrame:
    """Parsed numbers delivered to an output per branch that they match, and read back."""
    tagged = split_by_predicates(parsed_numbers(spark, root).select("seq", "value"), parity_branches())
    path = new_run_dir(spark, "even_odd_split")
    deliver_separately(tagged, "branch", path)
    return read_output(spark, tagged, path)


def map_with_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Parsed numbers plus one, computed by a mapper with per-task setup and teardown."""
    p = parsed_numbers(spark, root).select("seq", F.col("value").cast("bigint"))
    return lifecycle_map(p, AddOne(), "seq bigint, value bigint")


def partition_by_number(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Each parsed number placed in partition ``value mod n``."""
    p = parsed_numbers(spark, root).select("seq", "value")
    placed = layout_by_value(p, n, F.col("value"), out="_target")
    return with_partition_column(placed).select("seq", "value", "partition")


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

_PARSED_NUMBERS = """
  SELECT seq, TRY_CAST(value AS INTEGER) AS value FROM number_lines
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""

MAP_SENSOR_ID_SQL = "SELECT seq, id FROM readings"
FILTER_SENSOR_ID_SQL = "SELECT seq, id, ts, vc, feed, arrival_ts FROM readings WHERE id = 's1'"
KEY_BY_SENSOR_SQL = "SELECT seq, id, ts, vc, feed, arrival_ts FROM readings"
FLAT_MAP_READINGS_SQL = """
SELECT seq, 0 AS pos, vc::VARCHAR AS value FROM readings WHERE id = 's1'
UNION ALL SELECT seq, 0, ts::VARCHAR FROM readings WHERE id = 's2'
UNION ALL SELECT seq, 1, vc::VARCHAR FROM readings WHERE id = 's2'
"""
RENDER_READINGS_TEXT_SQL = """
SELECT seq, 'WaterSensor{id=''' || id || ''', ts=' || ts::VARCHAR || ', vc='
            || coalesce(vc::VARCHAR, 'null') || '}' AS line
FROM readings
"""
SENSOR_SIDE_OUTPUTS_SQL = """
SELECT seq, id, ts, vc, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END
FROM readings
"""
UNION_NUMBER_STREAMS_SQL = f"""
SELECT 'readings' AS source, seq, vc AS value FROM readings
UNION ALL SELECT 'markers', seq, payload FROM markers
UNION ALL SELECT 'number_lines', seq, value FROM ({_PARSED_NUMBERS})
"""
CONNECT_NUMBER_STREAMS_SQL = """
SELECT 'readings' AS source, seq, vc::VARCHAR AS value FROM readings
UNION ALL SELECT 'number_lines', seq, value FROM number_lines
"""
EVEN_ODD_SPLIT_SQL = f"""
SELECT seq, value, 'even' AS branch FROM ({_PARSED_NUMBERS}) WHERE value % 2 = 0
UNION ALL SELECT seq, value, 'odd' FROM ({_PARSED_NUMBERS}) WHERE value % 2 = 1
"""
MAP_WITH_LIFECYCLE_SQL = f"SELECT seq, value::BIGINT + 1 AS value FROM ({_PARSED_NUMBERS})"
PARTITION_BY_NUMBER_SQL = f"SELECT seq, value, ((value % 2) + 2) % 2 AS partition FROM ({_PARSED_NUMBERS})"
