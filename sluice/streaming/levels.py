"""A table of every sensor's newest reading, kept up to date by a line feed.

A batch publishes the newest line of each sensor in it under its batch id, and
the newest over all batches is the sensor's current level. Taking the newest
gives the same result in any order and however often a line comes, so neither
late lines nor replayed batches can do harm. Every ``FOLD_EVERY`` batches the
whole table is published instead, which bounds what a reader has to merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.jobs import ACCEPTED, QUARANTINE, tag_sensor_lines
from sluice.streaming.publish import append_new, exists, make_folder, publish_once

FOLD_EVERY = 50
LEVELS_SCHEMA = "id string, seq bigint, ts bigint, vc int, batch_id bigint"


def newest_by_sensor(rows: DataFrame) -> DataFrame:
    """Per ``id``, the row with the largest ``ts``, the highest ``seq`` among equal ones."""
    newest = rows.groupBy("id").agg(F.max(F.struct("ts", "seq", "vc")).alias("newest"))
    return newest.select("id", "newest.seq", "newest.ts", "newest.vc")


def current_levels(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The table at ``path``, one row per sensor; with ``before``, as it was ahead of that batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], LEVELS_SCHEMA).drop("batch_id")
    published = spark.read.schema(LEVELS_SCHEMA).parquet(path)
    if before is not None:
        published = published.where(F.col("batch_id") < before)
    last = published.agg(F.max("batch_id")).first()[0] or 0
    return newest_by_sensor(published.where(F.col("batch_id") >= last - last % FOLD_EVERY))


def sensor_levels_stream(lines: DataFrame, levels_path: str, quarantine_path: str, checkpoint: str, *,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of newest readings; lines that do not parse go to the quarantine, once each.

    Read the table with :func:`current_levels`. The quarantine holds ``seq``,
    ``value`` and ``reason``.
    """
    make_folder(lines.sparkSession, quarantine_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_sensor_lines(batch, ["seq"])
        rejected = tagged.where(F.col("status") == QUARANTINE).select("seq", "value", "reason")
        append_new(rejected, quarantine_path, ["seq"], number="seq")
        levels = newest_by_sensor(tagged.where(F.col("status") == ACCEPTED))
        if batch_id and batch_id % FOLD_EVERY == 0:
            levels = newest_by_sensor(levels.unionByName(current_levels(batch.sparkSession, levels_path, batch_id)))
        publish_once(levels, f"{levels_path}/batch_id={batch_id}", f"{checkpoint}/staging")

    w = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
