"""Typed readers for the stored inputs.

Every table is read with an explicit schema; nothing is inferred from the
data.  A table named ``t`` lives at ``<root>/t.parquet`` (a file or a
folder of part files).  Only the columns a job selects are read: Parquet
column pruning and filter pushdown apply to everything built on these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

KAFKA_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MARKERS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("payload", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

NUMBER_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS,
    "sensor_lines": SENSOR_LINES,
    "kafka_records": KAFKA_RECORDS,
    "markers": MARKERS,
    "text_lines": TEXT_LINES,
    "number_lines": NUMBER_LINES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files.

    The folder is the stream source and ``pathGlobFilter`` picks the
    table's files, so new files dropped next to it are picked up by later
    micro-batches.  A table stored as one file is one file of the stream.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
