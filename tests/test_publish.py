"""Rows that land once: which parts of the table a batch reads, and which copies stay."""
import datetime

import tempfile

from sluice.sources.tables import READINGS
from sluice.streaming.jobs import distinct_readings_stream
from sluice.streaming.publish import MOST_RANGES, append_new, make_folder, number_ranges
from tests.conftest import rows


def test_an_old_copy_adds_only_a_small_range(spark):
    batch = spark.createDataFrame([(n,) for n in [7, *range(1_000_000, 1_000_100)]] + [(None,)], "seq long")
    assert number_ranges(batch, "seq") == [(7, 7), (1_000_000, 1_000_099)]
    assert number_ranges(batch.where("seq IS NULL"), "seq") == []
    spread = spark.range(0, 1 << 62, 1 << 52)
    ranges = number_ranges(spread, "id")
    assert len(ranges) <= MOST_RANGES and ranges[0][0] == 0 and ranges[-1][1] == (1 << 62) - (1 << 52)
    ends = spark.createDataFrame([(-(1 << 63),), ((1 << 63) - 1,)], "seq long")
    assert number_ranges(ends, "seq") == [(-(1 << 63), -(1 << 63)), ((1 << 63) - 1, (1 << 63) - 1)]


def test_copies_are_left_out_in_any_batch_and_nulls_are_equal(spark):
    path = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    make_folder(spark, path)
    schema = "seq long, ts long, vc int"
    for batch in ([(1, 5, None), (2, 5, 0), (3, 5, None)], [], [(4, 5, None), (5, 900, 1), (6, None, 1)], [(7, None, 1), (8, 5, 0)]):
        append_new(spark.createDataFrame(batch, schema), path, ["ts", "vc"], number="ts", first_by="seq")
    assert [r[0] for r in rows(spark.read.parquet(path))] == [1, 2, 5, 6]


def test_readings_stay_distinct_over_batches_and_restarts(spark):
    run = tempfile.mkdtemp(prefix="distinct-", dir="/tmp")
    at = datetime.datetime(2024, 1, 1)

    def feed(*readings):
        spark.createDataFrame([(*r, 0, at) for r in readings], "seq long, id string, ts long, vc int, feed int, arrival_ts timestamp") \
            .coalesce(1).write.mode("append").parquet(f"{run}/feed")
        stream = spark.readStream.schema(READINGS).parquet(f"{run}/feed")
        distinct_readings_stream(stream, f"{run}/clean", f"{run}/checkpoint").awaitTermination()
        return [r[0] for r in rows(spark.read.schema(READINGS).parquet(f"{run}/clean"), "seq")]

    assert feed((2, "a", 1, 5), (1, "a", 1, 5), (3, "A", 1, 5)) == [1, 3]
    assert feed((4, "a", 1, 5), (5, "a", 1, None), (6, "a", -9, 5)) == [1, 3, 5, 6]
    assert feed((7, "a", 1, None), (8, "a ", 1, 5)) == [1, 3, 5, 6, 8]
