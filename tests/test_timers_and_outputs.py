"""Timers against a sequential loop, blocks under outliers, and separately delivered outputs."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.scan import block_plan
from sluice.plans import timers, transforms
from sluice.plans.common import parsed_lines, with_line_event_ms
from sluice.plans.windows import session_windows_event_time
from sluice.session import new_run_dir
from tests.conftest import rows


def sequential_firings(lines, offset_ms=5_000, delay_ms=3_000):
    """The firings as a job with one watermark and a list of timers makes them, row by row."""
    pending, fired, watermark, newest = set(), set(), None, None
    for seq, sensor, event_ms in sorted(lines):
        pending.add((sensor, event_ms + offset_ms))
        newest = event_ms if newest is None else max(newest, event_ms)
        if watermark is None or newest - delay_ms - 1 > watermark:
            watermark = newest - delay_ms - 1
            due = {p for p in pending if p[1] <= watermark}
            fired |= {(*p, seq) for p in due}
            pending -= due
    return fired | {(*p, None) for p in pending}


def test_event_timers_equal_a_sequential_loop(spark, data_dir):
    lines = with_line_event_ms(parsed_lines(spark, f"{data_dir}/odd")).select("seq", "id", "event_ms")
    got = {tuple(r) for r in timers.keyed_event_timers(spark, "unused", lines=lines).collect()}
    assert got == sequential_firings([tuple(r) for r in lines.collect()])


def test_a_timer_that_is_due_already_waits_for_the_next_rise(spark):
    lines = spark.createDataFrame([(0, "s1", 20000), (1, "s2", 1000), (2, "s1", 21000)],
                                  "seq long, id string, event_ms long")
    fired = timers.keyed_event_timers(spark, "unused", lines=lines)
    assert rows(fired.where("id = 's2'")) == [("s2", 6000, 2)]


def test_outliers_do_not_stretch_the_blocks(spark, data_dir):
    readings = spark.read.parquet(f"{data_dir}/sf0.01/readings.parquet").select("ts")
    for table in (readings, readings.union(spark.createDataFrame([(5,)], "ts long"))):
        low, width = block_plan(table, "ts", max_blocks=32)
        sizes = table.groupBy(F.floor((F.col("ts") - low) / width)).count()
        assert sizes.agg(F.max("count")).first()[0] <= 0.1 * table.count()


def test_a_near_epoch_reading_leaves_the_other_sessions_alone(spark, data_dir):
    before = rows(session_windows_event_time(spark, f"{data_dir}/odd"))
    folder = new_run_dir(spark, "one-more-reading")
    readings = spark.read.parquet(f"{data_dir}/odd/readings.parquet")
    extra = readings.limit(1).withColumns({"ts": F.lit(7).cast("bigint"), "id": F.lit("added for this test")})
    readings.union(extra).write.parquet(f"{folder}/readings.parquet")
    after = rows(session_windows_event_time(spark, folder).where("id != 'added for this test'"))
    assert after == before


@pytest.mark.parametrize("values, job, wanted", [
    (["s1", "s2", "main"], "routes", {"s1": [0, 4], "s2": [1], "main": [2, 3]}),
    (["even", "odd"], "branches", {"even": [0, 4], "odd": [1]}),
])
def test_each_output_holds_its_rows_alone(spark, values, job, wanted):
    if job == "routes":
        df = spark.createDataFrame([(0, "s1"), (1, "s2"), (2, "S1"), (3, " s1"), (4, "s1")], "seq long, id string")
        tagged, by = transforms.route(df, transforms.sensor_routes()), "route"
    else:
        df = spark.createDataFrame([(0, 2), (1, 7), (2, -7), (3, None), (4, 0)], "seq long, value int")
        tagged, by = transforms.split_by_predicates(df, transforms.parity_branches()), "branch"
    path = new_run_dir(spark, "outputs")
    transforms.deliver_separately(tagged, by, path)
    for value in values:
        assert [r[0] for r in rows(spark.read.parquet(f"{path}/{by}={value}"), "seq")] == wanted[value]
    assert rows(transforms.read_output(spark, tagged, path)) == rows(tagged)


def test_a_time_beyond_all_timestamps_does_not_stop_the_window_jobs(spark, data_dir):
    from sluice.plans import lateness
    from sluice.plans.common import with_line_event_ms
    # made-up lines for the test; the last one comes after a time that closes every window
    rows = [(1, "s1", 1000, 1), (2, "s1", 2000, 1), (3, "s1", (1 << 63) - 1, 1), (4, "s2", 10**16, 1), (5, "s1", 3000, 1)]
    lines = with_line_event_ms(spark.createDataFrame(rows, "seq long, id string, ts long, vc int"))
    for job in (lateness.sensor_window_counts, lateness.sensor_window_counts_lateness):
        found = job(spark, data_dir, lines=lines).collect()
        assert [(r.id, r.window_start.second, r.n) for r in found] == [("s1", 0, 2)]
    found = lateness.window_count_corrections(spark, data_dir, lines=lines).collect()
    assert [(r.id, r.n_published, r.n_complete) for r in found] == [("s1", 2, 3)]
