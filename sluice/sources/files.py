"""Folders of text files read once, with file and line number.

Large files are read in pieces by many tasks.  Lines end at ``\\n`` only: a
carriage return or any other character stays part of its line, and what follows
the last line end is a line too, also when it is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A byte order mark, which the line reader leaves out at the beginning of a file.
MARK_BYTES = 3


def _relative(spark: SparkSession, root: str, path: Column) -> Column:
    """A file's path below ``root``."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(base).toUri().getPath().rstrip("/") + "/"
    # '+' is literal in a path URI; keep it from decoding to a space
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    # the URI may be written file:/x or file:///x; compare from the path part
    return F.substring_index(decoded, prefix, -1)


def read_text_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file under ``root``: file, line_no, value.

    ``file`` is the path relative to ``root``; ``line_no`` starts at 1.  Rows of
    a piece are numbered as they are read, and a table with one row for each
    piece says how many lines of the file come before it.
    """
    options = {"recursiveFileLookup": "true"} | ({"pathGlobFilter": glob} if glob else {})
    files = spark.read.schema("value string").options(**options).text(root, lineSep="\n")
    lines = files.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("at"), "value")
    pieces = lines.groupBy("path", "size", "piece").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select("path", "piece", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("offset"))
    numbered = lines.join(offsets, ["path", "piece"]).select(
        "path", (F.col("at") + F.col("offset")).alias("line_no"), "value")

    # The line reader gives no row for an empty last line; the file's size tells that there is one.
    sizes = pieces.groupBy("path", "size").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).select(
        _relative(spark, root, F.col("path")).alias("file"), "n", (F.col("size") - F.col("bytes")).alias("rest"))
    ended = sizes.where(F.col("rest").isin(0, MARK_BYTES)).select("file", (F.col("n") + 1).cast("int").alias("line_no"))
    # An empty file has no piece, but its name is in the listing that the read is planned from.
    names = spark.createDataFrame([(name,) for name in files.inputFiles()], "path string").select(
        _relative(spark, root, F.col("path")).alias("file"))
    empty = names.join(sizes, "file", "left_anti").select("file", F.lit(1))
    return numbered.select(_relative(spark, root, F.col("path")).alias("file"), F.col("line_no").cast("int"), "value").union(
        ended.union(empty).select("file", "line_no", F.lit("")))
