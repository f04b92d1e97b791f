"""Jobs that deliver readings: the line ingest, hourly files and JDBC appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_sensor_lines
from sluice.plans.common import (
    distinct_lines, read_landed_lines, run_sensor_line_ingest, streamed_lines)
from sluice.plans.lateness import PARSED_LINES_SQL
from sluice.session import new_run_dir
from sluice.sinks.text import hour_bucket, hourly_text_stream, read_bucketed_text, reading_line
from sluice.sources.tables import READINGS, stream_table
from sluice.streaming.jobs import ACCEPTED, QUARANTINE, distinct_readings_stream

INGEST_COLS = ["seq", "feed", "arrival_ts", "id", "ts", "vc"]


def ingest_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Readings landed by the line ingest (one per distinct parsed seq)."""
    landed = read_landed_lines(spark, run_sensor_line_ingest(spark, root))
    return landed.where(F.col("status") == ACCEPTED).select(*INGEST_COLS)


def quarantined_lines(spark: SparkSession, landed: str) -> DataFrame:
    """Rejected lines of a landed ingest: seq, value and reason."""
    q = read_landed_lines(spark, landed).where(F.col("status") == QUARANTINE)
    return q.select("seq", "value", "reason")


def quarantined_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sensor lines that do not parse (one per distinct seq): seq, value, reason."""
    _, bad = parse_sensor_lines(distinct_lines(spark, root), keep=["seq"])
    return bad


def hourly_reading_files(spark: SparkSession, root: str) -> DataFrame:
    """Readings written as ``id,ts,vc`` lines into hourly folders, read back.

    The files come from the stream sink, which begins new ones at 1 MiB and with every batch.
    """
    run = new_run_dir(spark, "hourly_reading_files")
    lines = stream_table(spark, root, "readings").select(hour_bucket("arrival_ts").alias("bucket"),
                                                         reading_line().alias("value"))
    hourly_text_stream(lines, f"{run}/files", f"{run}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return read_bucketed_text(spark, f"{run}/files")


def deduplicated_readings(spark: SparkSession, root: str) -> DataFrame:
    """The table of readings that the live feed keeps clean: re-sent measurements stand in it once."""
    run = new_run_dir(spark, "deduplicated_readings")
    distinct_readings_stream(stream_table(spark, root, "readings"), f"{run}/readings", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(READINGS).parquet(f"{run}/readings")


def jdbc_rows(lines: DataFrame) -> DataFrame:
    """The rows a JDBC append of parsed lines writes: id, ts, vc."""
    return lines.select("id", "ts", "vc")


def jdbc_export_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended to ``ws(id, ts, vc)``: one per distinct parsed line.

    :func:`sluice.streaming.jobs.jdbc_append_stream` performs the append
    against a database; this job returns the rows it delivers.
    """
    return jdbc_rows(streamed_lines(spark, root))


# -- the results stated in SQL (DuckDB), compared with the jobs in tests --------

HOURLY_READING_FILES_SQL = """
SELECT strftime(arrival_ts, '%Y-%m-%d %H') AS bucket,
       id || ',' || ts::VARCHAR || ',' || coalesce(vc::VARCHAR, 'null') AS value
FROM readings
"""

DEDUPLICATED_READINGS_SQL = """
SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) = 1
"""

INGEST_SENSOR_LINES_SQL = f"SELECT seq, feed, arrival_ts, id, ts, vc FROM ({PARSED_LINES_SQL})"
JDBC_EXPORT_READINGS_SQL = f"SELECT id, ts, vc FROM ({PARSED_LINES_SQL})"
