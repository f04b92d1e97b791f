"""Inputs produced by Spark itself: literal rows and numbered sequences.

Order matters to running aggregates, so literal rows get an explicit
``seq`` (their position) and generated rows carry their index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_elements(spark: SparkSession, values: Sequence, schema: str) -> DataFrame:
    """A bounded input of literal rows, in order and with duplicates, plus ``seq``."""
    rows = [(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"seq bigint, {schema}")


def sequence(spark: SparkSession, count: int, make: Callable[[Column], Column],
             name: str = "value") -> DataFrame:
    """``make(i)`` for ``i`` in ``0 .. count-1``, spread over the cluster."""
    return spark.range(count).select(F.col("id").alias("seq"), make(F.col("id")).alias(name))


def rate_sequence(spark: SparkSession, count: int, rows_per_second: int,
                  make: Callable[[Column], Column], name: str = "value") -> DataFrame:
    """A stream of ``make(i)`` at a capped rate, stopping after ``count`` rows.

    Spark's rate source keeps counting; rows past ``count`` are filtered,
    and the caller stops the query once the sink has all ``count`` rows.
    """
    src = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return src.where(F.col("value") < count).select(
        F.col("value").alias("seq"), make(F.col("value")).alias(name),
        F.col("timestamp").alias("proc_time"))
