"""Shared inputs of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_sensor_lines
from sluice.session import new_run_dir
from sluice.sources.tables import read_table, stream_table
from sluice.streaming.jobs import ACCEPTED, LANDED_LINES_SCHEMA, ingest_sensor_lines_stream

# Sensor lines are stamped with event time ts + 1000 ms (a fixed offset of the feed).
LINE_EVENT_OFFSET_MS = 1000


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sensor lines with captured-twice copies removed (same ``seq``)."""
    return read_table(spark, root, "sensor_lines").dropDuplicates(["seq"])


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sensor lines as readings: seq, feed, arrival_ts, id, ts, vc."""
    good, _ = parse_sensor_lines(distinct_lines(spark, root),
                                 keep=["seq", "feed", "arrival_ts"])
    return good


def run_sensor_line_ingest(spark: SparkSession, root: str) -> str:
    """Run the checkpointed line ingest over the stored feed; returns the landed folder.

    The ingest de-duplicates and parses the feed incrementally and lands
    readings (``status=accepted``) plus a quarantine (``status=quarantine``).
    """
    run = new_run_dir(spark, "ingest_sensor_lines")
    q = ingest_sensor_lines_stream(stream_table(spark, root, "sensor_lines"),
                                   f"{run}/landed", f"{run}/checkpoint")
    q.awaitTermination()
    return f"{run}/landed"


def read_landed_lines(spark: SparkSession, landed: str) -> DataFrame:
    """The output of the line ingest, accepted and quarantined rows."""
    return spark.read.schema(LANDED_LINES_SCHEMA).parquet(landed)


def streamed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sensor lines read by the line ingest: seq, feed, arrival_ts, id, ts, vc."""
    landed = read_landed_lines(spark, run_sensor_line_ingest(spark, root))
    return landed.where(F.col("status") == ACCEPTED).select(
        "seq", "feed", "arrival_ts", "id", "ts", "vc")


def with_line_event_ms(df: DataFrame, offset_ms: int = LINE_EVENT_OFFSET_MS) -> DataFrame:
    """Add ``event_ms``; a sum beyond 64 bits stays at the largest value."""
    return df.withColumn("event_ms", F.coalesce(F.try_add("ts", F.lit(offset_ms)), F.lit((1 << 63) - 1)))
