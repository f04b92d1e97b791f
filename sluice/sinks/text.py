"""Text renderings and text-file sinks.

The hourly file sink writes part files through Spark into a staging folder of
this run, already under their final names, and then renames each hour's folder
to ``<root>/<bucket>``.  The driver so handles one folder per hour of data,
however many files it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import HOUR_BUCKET_PATTERN, utc_text
from sluice.streaming.publish import make_folder

ONE_MIB = 1 << 20


def reading_line(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """``id,ts,vc`` with decimals, a null vc written as ``null``."""
    return F.concat(F.col(id_col), F.lit(","), F.col(ts_col).cast("string"), F.lit(","),
                    F.coalesce(F.col(vc_col).cast("string"), F.lit("null")))


def hour_bucket(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH`` of a timestamp in UTC."""
    return utc_text(ts, HOUR_BUCKET_PATTERN)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


#: Makes Spark's CSV writer put out one text column as it is, under a file extension of choice.
#: None of the control characters takes effect unless a line holds it.
_AS_LINES = {"sep": "\x01", "escape": "\x02", "charToEscapeQuoteEscaping": "\x03", "comment": "\x04",
             "quote": "", "escapeQuotes": "false", "emptyValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Lines that the CSV writer would leave out or quote.
_NOT_AS_LINES = r"\A\z|[\x00-\x04\r\n]"


def write_bucketed_text(df: DataFrame, root: str, staging: str, *, bucket: str = "bucket",
                        value: str = "value", prefix: str = "example", suffix: str = ".log",
                        max_bytes: int = ONE_MIB) -> None:
    """Write ``value`` lines into ``root/<bucket>/`` part files, rolled by size.

    ``staging`` must be a new folder owned by this call; it is removed once its
    folders are renamed.  Files are moved one by one only where the bucket has
    files already, or if some line is empty or holds a carriage return, which
    only Spark's text writer keeps as it is and that does not know ``suffix``.
    """
    spark = df.sparkSession
    longest, special = df.agg(F.max(F.octet_length(value)), F.bool_or(F.col(value).rlike(_NOT_AS_LINES))).first()
    # rebalance by bucket: AQE gathers each hour into few tasks (splitting
    # large hours), so an hour is a few files rather than one per input task
    writer = (df.select(bucket, value).hint("rebalance", bucket)
              .write.mode("errorifexists").option("lineSep", "\n")
              .option("mapreduce.output.basename", prefix)
              .option("maxRecordsPerFile", max(1, max_bytes // ((longest or 0) + 1))).partitionBy(bucket))
    if special:
        writer.text(staging)
    else:
        writer.options(**_AS_LINES, extension=suffix.lstrip(".")).csv(staging)
    fs, jvm = _fs(spark, staging)
    path = jvm.org.apache.hadoop.fs.Path

    def move(src, dst) -> None:
        if not fs.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")

    fs.mkdirs(path(root))
    for folder in fs.listStatus(path(staging)):
        if not folder.isDirectory():
            continue
        name = folder.getPath().getName().split("=", 1)[1]
        target = path(root, jvm.java.net.URLDecoder.decode(name, "UTF-8") if "%" in name else name)
        if not special and not fs.exists(target):
            move(folder.getPath(), target)
            continue
        fs.mkdirs(target)
        for part in fs.listStatus(folder.getPath()):
            own = part.getPath().getName()
            move(part.getPath(), path(target, own.removesuffix(".txt").removesuffix(suffix) + suffix))
    fs.delete(path(staging), True)


def read_bucketed_text(spark: SparkSession, root: str, prefix: str = "example",
                       suffix: str = ".log") -> DataFrame:
    """Lines of the part files under ``root/<bucket>/``: ``bucket, value``."""
    df = (spark.read.option("recursiveFileLookup", "true")
          .option("pathGlobFilter", f"{prefix}-*{suffix}")
          .schema("value string").text(root, lineSep="\n"))
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.select(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("bucket"),
                     "value")


def hourly_text_stream(lines: DataFrame, root: str, checkpoint: str, *, bucket: str = "bucket",
                       value: str = "value", prefix: str = "example", suffix: str = ".log",
                       roll_seconds: int = 10, max_bytes: int = ONE_MIB, trigger: dict | None = None):
    """Stream lines into ``root/<bucket>/`` part files, a new file every 10 s or 1 MiB.

    Each micro-batch (one per ``roll_seconds``, or as ``trigger`` says) is written with
    :func:`write_bucketed_text` into a staging folder of its own, then moved
    into place, and a marker records the batch as done; a replayed batch
    with a marker is skipped.  A failure in the middle of the moves can
    leave that batch's moved files in place when it is replayed, so the sink
    is at-least-once for that window and exactly-once otherwise.
    """
    make_folder(lines.sparkSession, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{checkpoint}/committed/batch-{batch_id}"
        fs, jvm = _fs(spark, marker)
        done = jvm.org.apache.hadoop.fs.Path(marker)
        if fs.exists(done):
            return
        staging = f"{checkpoint}/staging/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        write_bucketed_text(batch, root, staging, bucket=bucket, value=value, prefix=prefix,
                            suffix=suffix, max_bytes=max_bytes)
        fs.create(done, True).close()

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{roll_seconds} seconds"})).start())
