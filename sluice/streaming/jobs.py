"""Incremental jobs that checkpoint their progress and resume after a stop.

Every job takes a streaming DataFrame (files, line feeds or Kafka), writes
through a sink that commits output together with source offsets, and keeps
its state in the checkpoint folder.  Restarting with the same checkpoint
neither loses nor repeats output:

* landing jobs append only rows that the table does not hold yet, so neither
  a retried batch nor a copy that arrives much later lands twice;
* Kafka sinks are at-least-once; every message carries a stable
  ``record_id`` header so readers can drop repeats;
* JDBC appends run in ``foreachBatch``; a failed batch is retried by Spark.

Run with ``trigger(availableNow=True)`` to process what is there and stop,
or with a processing-time trigger to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.parsing import (
    decode_utf8, reject_reason, sensor_line_fields, valid_utf8)
from sluice.functions.timefmt import HOUR_BUCKET_PATTERN, utc_text
from sluice.streaming.publish import append_new, make_folder

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

# Schemas of what the landing jobs write, for reading it back (also when a
# run landed nothing).
LANDED_LINES_SCHEMA = ("seq bigint, feed int, arrival_ts timestamp, value string, id string, "
                       "ts bigint, vc int, reason string, status string")
LANDED_KAFKA_SCHEMA = ("partition int, offset bigint, timestamp timestamp, value string, "
                       "id string, ts bigint, vc int, reason string, status string")
MESSAGE_LOG_SCHEMA = ("topic string, key binary, value binary, "
                      "headers array<struct<key:string,value:binary>>, record_id string")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def land_once(rows: DataFrame, out_path: str, checkpoint: str, key: list[str], *, number: str,
              partition_by: str | None = None, first_by: str | None = None,
              trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, each ``key`` once however often it arrives."""
    make_folder(rows.sparkSession, out_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, out_path, key, number=number, partition_by=[partition_by] if partition_by else [],
                   first_by=first_by)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def tag_sensor_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines with parsed ``id, ts, vc``, a ``status`` and a reject ``reason``."""
    f = sensor_line_fields("value")
    return lines.select(*keep, "value", f["id"].alias("id"), f["ts"].alias("ts"),
                        f["vc"].alias("vc"),
                        F.when(f["ok"], F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINE)).alias("status"),
                        reject_reason("value").alias("reason"))


def ingest_sensor_lines_stream(lines: DataFrame, out_path: str, checkpoint: str, *,
                               trigger: dict | None = None) -> StreamingQuery:
    """Parse a stream of sensor lines into readings and a quarantine.

    One table partitioned by ``status``: ``status=accepted`` is the readings
    table, ``status=quarantine`` holds rejected lines with their ``seq``, raw
    ``value`` and ``reason``.  A ``seq`` that was captured again lands once.
    """
    tagged = tag_sensor_lines(lines, ["seq", "feed", "arrival_ts"])
    return land_once(tagged, out_path, checkpoint, ["seq"], number="seq", partition_by="status",
                     trigger=trigger)


def distinct_readings_stream(readings: DataFrame, out_path: str, checkpoint: str, *,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of readings in which each measurement (id, ts, vc) stands once, as it first arrived.

    Readings must arrive in ``seq`` order across micro-batches.
    """
    return land_once(readings, out_path, checkpoint, ["id", "ts", "vc"], number="ts", first_by="seq", trigger=trigger)


def tag_kafka_readings(records: DataFrame) -> DataFrame:
    """Kafka records with parsed ``id, ts, vc``, a ``status`` and a reject ``reason``.

    A record is accepted when its value is valid UTF-8 and parses as an
    ``id,ts,vc`` line; null (tombstone), undecodable and unparsable values
    go to the quarantine.
    """
    text = decode_utf8("value")
    f = sensor_line_fields(text)
    ok = F.coalesce(valid_utf8("value"), F.lit(False)) & f["ok"]
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(~valid_utf8("value"), F.lit("invalid UTF-8"))
              .otherwise(reject_reason(text)))
    return records.select("partition", "offset", "timestamp", text.alias("value"),
                          f["id"].alias("id"), f["ts"].alias("ts"), f["vc"].alias("vc"),
                          F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINE)).alias("status"),
                          F.when(~ok, reason).alias("reason"))


def kafka_readings_stream(records: DataFrame, out_path: str, checkpoint: str, *,
                          topic: str = "ws", trigger: dict | None = None) -> StreamingQuery:
    """Land a Kafka topic of ``id,ts,vc`` values as readings plus a quarantine."""
    tagged = tag_kafka_readings(records.where(F.col("topic") == F.lit(topic)))
    return land_once(tagged, out_path, checkpoint, ["partition", "offset"], number="offset",
                     partition_by="status", trigger=trigger)


def archive_records_stream(records: DataFrame, out_path: str, checkpoint: str, *,
                           trigger: dict | None = None) -> StreamingQuery:
    """Archive Kafka records once each into hourly folders of record time (UTC)."""
    out = records.select("topic", "partition", "offset", "timestamp", "key", "value",
                   utc_text("timestamp", HOUR_BUCKET_PATTERN).alias("bucket"))
    return land_once(out, out_path, checkpoint, ["topic", "partition", "offset"], number="offset",
                     partition_by="bucket", trigger=trigger)


def kafka_messages(lines: DataFrame, topic: str, *, keyed: bool,
                   id_prefix: str = "sensor_lines") -> DataFrame:
    """Kafka-sink rows for text lines: ``topic, key, value, headers, record_id``.

    The key is the text before the first comma when ``keyed`` (the whole
    line without a comma), else null.  ``record_id`` is derived from the
    line's ``seq`` only, so every redelivery carries the same id.
    """
    rid = F.concat(F.lit(f"{id_prefix}:"), F.col("seq").cast("string"))
    key = F.encode(F.substring_index(F.col("value"), ",", 1), "UTF-8") if keyed \
        else F.lit(None).cast("binary")
    header = F.struct(F.lit("record_id").alias("key"), F.encode(rid, "UTF-8").alias("value"))
    return lines.select(F.lit(topic).alias("topic"), key.alias("key"),
                        F.encode(F.col("value"), "UTF-8").alias("value"),
                        F.array(header).alias("headers"), rid.alias("record_id"))


def export_lines_stream(lines: DataFrame, checkpoint: str, *, topic: str = "ws",
                        keyed: bool = False, kafka_options: dict | None = None,
                        log_path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Forward every line to a Kafka topic, at least once, with a stable record id.

    A line that the feed captured twice is sent twice under one id, and readers
    drop it as they drop any repeat.

    With ``kafka_options`` (``kafka.bootstrap.servers`` ...) the messages go
    to Kafka; with ``log_path`` the same message rows are appended to a
    Parquet log, which stands in for the topic where no broker is reachable.
    """
    msgs = kafka_messages(lines, topic, keyed=keyed)
    if kafka_options:
        w = msgs.drop("record_id").writeStream.format("kafka")
        for k, v in kafka_options.items():
            w = w.option(k, v)
        w = w.option("checkpointLocation", checkpoint)
        return _trigger(w, trigger).start()
    w = (msgs.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return _trigger(w, trigger).start(log_path)


def jdbc_append_stream(readings: DataFrame, url: str, table: str, checkpoint: str, *,
                       properties: dict | None = None, batch_rows: int = 100,
                       max_retries: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch of ``id, ts, vc`` to a JDBC table.

    Rows go in JDBC batches of ``batch_rows`` and the 3 s trigger bounds how
    long a row waits.  A batch whose write fails is retried up to
    ``max_retries`` times before the query fails; a failed query resumes
    from its checkpoint at the same micro-batch.  Appends are at-least-once:
    a retry after a partial write can repeat rows.  A missing table is
    created as ``(id VARCHAR(255), ts BIGINT, vc INT)``.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    props.setdefault("createTableColumnTypes", "id VARCHAR(255)")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "ts", "vc")
        for attempt in range(max_retries + 1):
            try:
                rows.write.jdbc(url, table, mode="append", properties=props)
                return
            except Exception:
                if attempt == max_retries:
                    raise

    w = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger or {"processingTime": "3 seconds"}).start()
