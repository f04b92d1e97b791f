"""Line feeds as replayable streams.

A socket feed cannot be replayed after a failure.  Here a feed is a folder
that grows by files of lines (``seq, value``); Spark's file source reads
new files as they arrive, records which ones it has read in the
checkpoint, and resumes after a stop without reading a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_FEED_SCHEMA = "seq bigint, value string"


def line_feed_stream(spark: SparkSession, folder: str, *, files_per_batch: int = 1,
                     schema: str = LINE_FEED_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Stream the line files of ``folder`` in arrival order, a few per micro-batch."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(folder))
