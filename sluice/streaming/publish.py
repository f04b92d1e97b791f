"""Publishing per-batch outputs exactly once.

A micro-batch that is replayed after a failure must not publish twice.
:func:`append_new` leaves out the rows that are in the table already, whether
an earlier batch or an interrupted run of the same one wrote them.
:func:`publish_once` writes to a fresh staging folder and renames it to a path
named by the batch id, unless that path exists; this needs a file system with
atomic renames, such as HDFS.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ranges of a table that one batch reads at most.
MOST_RANGES = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def number_ranges(batch: DataFrame, number: str) -> list[tuple[int, int]]:
    """Up to ``MOST_RANGES`` ranges that hold every ``number`` of the batch and leave out its wide gaps."""
    low, high = batch.agg(F.min(number), F.max(number)).first()
    if low is None:
        return []
    width = (high - low) // (2 * MOST_RANGES - 1) + 1
    piece = F.floor((F.col(number).cast("double") - float(low)) / float(width)).alias("piece")
    pieces = batch.where(F.col(number).isNotNull()).groupBy(piece).agg(F.min(number), F.max(number)).collect()
    ranges, last = [], None
    for at, first, final in sorted(pieces):
        if last is not None and at == last + 1:
            first = ranges.pop()[0]
        ranges.append((first, final))
        last = at
    return ranges


def append_new(batch: DataFrame, path: str, key: Sequence[str], *, number: str,
               partition_by: Sequence[str] = (), first_by: str | None = None) -> None:
    """Append the rows of a micro-batch whose ``key`` the table at ``path`` does not hold yet.

    Only the parts of the table are read whose ``number``, a column of the key,
    lies in one of the batch's ranges; Parquet keeps the smallest and largest
    value of every row group, so the rest is skipped, also where a single old
    copy lies far from the batch's other rows.  No state outlives the batch, and
    a copy is found however much later it arrives.  Nulls in the key are equal.
    Of copies within the batch the one with the lowest ``first_by`` is kept, or any.
    """
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    touched = F.col(number).isNull()
    for low, high in number_ranges(batch, number):
        touched |= F.col(number).between(low, high)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema if f.name in key)
    landed = spark.read.schema(schema).parquet(path).where(touched).select(*[F.col(k).alias(f"landed_{k}") for k in key])
    if first_by is None:
        once = batch.dropDuplicates(list(key))
    else:
        others = [first_by, *[c for c in batch.columns if c not in (first_by, *key)]]
        once = batch.groupBy(*key).agg(F.min(F.struct(*others)).alias("first")).select(
            *[F.col(c if c in key else f"first.{c}") for c in batch.columns])
    same = [F.col(k).eqNullSafe(F.col(f"landed_{k}")) for k in key]
    fresh = once.join(landed, on=same, how="left_anti")
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)


def publish_once(df: DataFrame, final: str, staging_root: str) -> None:
    """Write ``df`` to ``final`` atomically, unless ``final`` already exists."""
    spark = df.sparkSession
    if exists(spark, final):
        return
    tmp = f"{staging_root}/{uuid.uuid4().hex}"
    df.write.parquet(tmp)
    fs, src, jvm = _fs(spark, tmp)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not publish {final}")
