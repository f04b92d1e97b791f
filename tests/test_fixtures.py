"""Small hand-made inputs with known results, one per operator family."""
from pyspark.sql import functions as F

from sluice.operators.eventtime import event_time_windows
from sluice.operators.joins import interval_join, window_join
from sluice.operators.routing import flat_map_values, merge_streams, route, split_by_predicates
from sluice.operators.running import (
    count_windows, running_max, running_max_by, running_sum, sliding_count_windows,
    with_first_row)
from sluice.operators.timers import event_time_timer_firings, processing_timer_firings
from sluice.operators.windows import gap_sessions, time_windows
from sluice.plans.lateness import sensor_window_counts, window_firings
from sluice.plans.wordcount import running_word_counts, tokens
from tests.conftest import rows

REPEATED_KEYS = [(0, "s1", 1, 1), (1, "s1", 234, 211), (2, "s2", 2, 2), (3, "s2", 1, 21), (4, "s3", 3, 3)]
READING = "seq long, id string, ts long, vc int"


def test_running_sum_max_and_max_by(spark):
    df = spark.createDataFrame(REPEATED_KEYS + [(5, "s1", 999, 211)], READING)
    s = with_first_row(df, ["id"], "seq", ["ts"], aggs={"vc_sum": ("sum", F.col("vc").cast("bigint"))})
    assert rows(s, "seq", "first_ts", "vc_sum")[:5] == [(0, 1, 1), (1, 1, 212), (2, 2, 2), (3, 2, 23), (4, 3, 3)]
    m = running_max(df, ["id"], ["seq"], "vc", out="vc_max")
    assert [r[1] for r in rows(m, "seq", "vc_max")] == [1, 211, 2, 21, 3, 211]
    b = running_max_by(df, ["id"], "seq", "vc", ["ts", "vc"])
    got = rows(b, "seq", "best_ts", "best_vc")
    assert got == [(0, 1, 1), (1, 234, 211), (2, 2, 2), (3, 1, 21), (4, 3, 3), (5, 234, 211)]


def test_running_reduce_and_nulls(spark):
    df = spark.createDataFrame([(0, "s1", 1, None), (1, "s1", 234, 211), (2, "s2", 2, 2),
                                (3, "s2", 24, 21), (4, "s3", 3, 3)], READING)
    r = running_sum(df, ["id"], ["seq"], "vc", out="vc_sum")
    assert rows(r, "seq", "ts", "vc_sum") == [(0, 1, None), (1, 234, 211), (2, 2, 2), (3, 24, 23), (4, 3, 3)]


def test_word_counts_on_four_lines(spark):
    lines = spark.createDataFrame(list(enumerate(["hello java", "hello shigh", "hello abc", "hello spdb"])),
                                  "seq long, value string")
    t = tokens(lines)
    assert t.count() == 8
    totals = dict(rows(t.groupBy("word").count()))
    assert totals == {"hello": 4, "java": 1, "shigh": 1, "abc": 1, "spdb": 1}
    run = rows(running_word_counts(t), "seq", "pos", "word", "n")
    assert [(w, n) for _, _, w, n in run] == [("hello", 1), ("java", 1), ("hello", 2), ("shigh", 1),
                                             ("hello", 3), ("abc", 1), ("hello", 4), ("spdb", 1)]


OUT_OF_ORDER = [(0, 1000), (1, 9000), (2, 12999), (3, 5000), (4, 13000), (5, 6000), (6, 14999),
      (7, 7000), (8, 15000), (9, 8000), (10, 11000), (11, 23000)]


def _out_of_order(spark):
    return spark.createDataFrame([(s, "s1", e, 1, e) for s, e in OUT_OF_ORDER],
                                 "seq long, id string, ts long, vc int, event_ms long")


def test_allowed_lateness_firings(spark):
    firings, too_late = window_firings(_out_of_order(spark), size_ms=10000, delay_ms=3000, lateness_ms=2000)
    got = rows(firings, "window_start_ms", "firing", "n")
    assert got == [(0, 0, 3), (0, 1, 4), (0, 2, 5), (10000, 0, 5), (20000, 0, 1)]
    assert [r[0] for r in rows(too_late, "seq")] == [9]


def test_bounded_disorder_drops_closed_windows(spark):
    out = sensor_window_counts(spark, "unused", lines=_out_of_order(spark))
    got = rows(out.select(F.unix_millis("window_start").alias("s"), "n"))
    assert got == [(0, 3), (10000, 5), (20000, 1)]


def test_window_shapes(spark):
    times = spark.createDataFrame([(t,) for t in [-1, 0, 9999, 10000]], "ms long").select(
        F.timestamp_millis("ms").alias("t"))
    w = time_windows(times, [], "t", "10 seconds", [F.count(F.lit(1)).alias("n")])
    assert rows(w.select(F.unix_millis("window_start"), "n")) == [(-10000, 1), (0, 2), (10000, 1)]
    one = spark.createDataFrame([(1000,)], "ms long").select(F.timestamp_millis("ms").alias("t"))
    sl = time_windows(one, [], "t", "10 seconds", [F.count(F.lit(1)).alias("n")], slide="2 seconds")
    assert [r[0] for r in rows(sl.select(F.unix_millis("window_start")))] == [-8000, -6000, -4000, -2000, 0]
    ses = spark.createDataFrame([(0, "k", 0, 1), (1, "k", 10000, 1), (2, "k", 20001, 1)], READING)
    s = gap_sessions(ses, ["id"], "ts", "seq", 10000, {"n": ("count", F.lit(1))})
    assert rows(s, "session_start_us", "session_last_us", "n") == [(0, 10000000, 2), (20001000, 20001000, 1)]


def test_count_windows(spark):
    df = spark.createDataFrame([(i, "s1", i, i) for i in range(1, 13)], READING)
    full = count_windows(df, ["id"], "seq", 5, [F.sum("vc").alias("s")])
    assert [r[0] for r in rows(full, "s")] == [15, 40]
    sl = sliding_count_windows(df, ["id"], "seq", "vc", 5, 2)
    assert [r[1] for r in rows(sl, "seq", "vc_sum")] == [3, 10, 20, 30, 40, 50]
    s = running_sum(df, ["id"], ["seq"], "vc", out="t").where(F.col("vc") % 4 == 0)
    assert [r[0] for r in rows(s, "t")] == [10, 36, 78]


def test_window_reduce_and_aggregate(spark):
    df = spark.createDataFrame([(0, "s1", 9, 1), (1, "s1", 2, 5)], READING)
    out = event_time_windows(df.withColumn("e", F.lit(0)), order=["seq"], event_ms="e", delay_ms=0,
                             size_ms=10000, keys=["id"],
                             aggs=[F.max_by("ts", "seq").alias("ts"),
                                   F.sum(F.col("vc").cast("bigint")).alias("s"),
                                   F.sum(F.col("vc").cast("bigint")).cast("string").alias("txt")])
    assert rows(out, "id", "ts", "s", "txt") == [("s1", 2, 6, "6")]


def test_event_time_timers(spark):
    df = spark.createDataFrame([(0, "s1", 1000), (1, "s1", 2000), (2, "s2", 3000), (3, "s1", 8000),
                                (4, "s2", 8001), (5, "s1", 9000)], "seq long, id string, e long")
    fired = event_time_timer_firings(df, key="id", order="seq", event_ms="e",
                                     timer_ms=F.lit(5000).cast("bigint"), delay_ms=3000)
    assert rows(fired) == [("s1", 5000, 4), ("s1", 5000, 5), ("s2", 5000, 4)]


def test_processing_timers_with_delete(spark):
    df = spark.createDataFrame([(0, "a", 0), (1, "a", 4999), (2, "a", 9999), (3, "b", 0)],
                               "seq long, id string, ms long").select(
        "seq", "id", F.timestamp_millis("ms").alias("arrival_ts"))
    fired = processing_timer_firings(df, ["id"], "arrival_ts", "seq", 5000)
    assert [r[0] for r in rows(fired, "seq")] == [1, 2, 3]


JOIN_LEFT = [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5), ("e", 4), ("f", 0)]
JOIN_RIGHT = [("a", 1, 1), ("a", 11, 2), ("b", 6, 3), ("c", 9, 4), ("d", 7, 5), ("e", 5, 6), ("f", 4, 7)]


def _join_sides(spark):
    left = spark.createDataFrame([(k, i, s * 1000) for i, (k, s) in enumerate(JOIN_LEFT)],
                                 "id string, lseq long, lts long")
    right = spark.createDataFrame([(k, i, s * 1000, p) for i, (k, s, p) in enumerate(JOIN_RIGHT)],
                                  "id string, rseq long, rts long, payload int")
    return left, right


def test_window_and_interval_join(spark):
    left, right = _join_sides(spark)
    wj = rows(window_join(left, right, ["id"], "lts", "rts", 5000), "id", "lts", "rts")
    assert wj == [("a", 1000, 1000), ("a", 2000, 1000), ("d", 5000, 7000), ("f", 0, 4000)]
    ij = rows(interval_join(left, right, ["id"], "lts", "rts", -2000, 2000), "id", "lts", "rts")
    assert ij == [("a", 1000, 1000), ("a", 2000, 1000), ("d", 5000, 7000), ("e", 4000, 5000)]


def test_routing_and_merges(spark):
    df = spark.createDataFrame([(0, "s1", 1, 1), (1, "s2", 2, 2), (2, "s3", 3, 3), (3, "S1", 4, 4)], READING)
    r = route(df, [("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")])
    assert rows(r, "seq", "route") == [(0, "s1"), (1, "s2"), (2, "main"), (3, "main")]
    fm = flat_map_values(spark.createDataFrame([(0, "s1", 1, 1), (1, "s2", 24, 21), (2, "s3", 3, 3)], READING),
                         [(F.col("id") == "s1", [F.col("vc")]), (F.col("id") == "s2", [F.col("ts"), F.col("vc")])],
                         keep=["seq"])
    assert rows(fm) == [(0, 0, "1"), (1, 0, "24"), (1, 1, "21")]
    nums = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, -2, -3]], "value int")
    sp = split_by_predicates(nums, {"even": F.col("value") % 2 == 0, "odd": F.col("value") % 2 == 1})
    assert rows(sp) == [(-2, "even"), (0, "even"), (1, "odd"), (2, "even"), (3, "odd")]
    a = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5]], "value int")
    b = spark.createDataFrame([(v,) for v in [33, 4, 5, 56, 6, 7, 8]], "value int")
    c = spark.createDataFrame([(v,) for v in ["11", "333", "224", "567", "4456"]], "value string")
    u = merge_streams(a, b, c.select(F.col("value").cast("int")))
    assert u.count() == 17 and u.agg(F.sum("value")).first()[0] == 5725


def test_generated_inputs(spark):
    from sluice.sources.generated import from_elements, sequence
    src = from_elements(spark, [1, 3, 4, 3, 1], "value int")
    assert rows(src) == [(0, 1), (1, 3), (2, 4), (3, 3), (4, 1)]
    gen = sequence(spark, 100, lambda i: F.concat(F.lit("number:"), i.cast("string")))
    vals = {r.value for r in gen.collect()}
    assert len(vals) == 100 and "number:0" in vals and "number:99" in vals


def test_lifecycle_map_opens_and_closes_once_per_task(spark):
    import os
    import tempfile

    from sluice.operators.lifecycle import TaskMapper, map_with_lifecycle

    marks = tempfile.mkdtemp(prefix="lifecycle-", dir="/tmp")

    class Recording(TaskMapper):
        def open(self, task_index):
            self.path = os.path.join(marks, f"task-{task_index}")
            with open(self.path, "a") as fh:
                fh.write("open\n")

        def map(self, batch):
            return batch.assign(value=batch["value"] + 1)

        def close(self):
            with open(self.path, "a") as fh:
                fh.write("close\n")

    df = spark.createDataFrame([(i,) for i in range(1, 5)], "value long").repartition(3)
    out = map_with_lifecycle(df, Recording(), "value long")
    assert sorted(r.value for r in out.collect()) == [2, 3, 4, 5]
    logs = [open(os.path.join(marks, f)).read() for f in os.listdir(marks)]
    assert len(logs) == 3 and all(log == "open\nclose\n" for log in logs)


def test_window_aggregate_with_a_custom_accumulator(spark):
    import pandas as pd

    @F.pandas_udf("string")
    def sum_as_text(v: pd.Series) -> str:
        return str(int(v.fillna(0).sum()))

    df = spark.createDataFrame([(0, "s1", 9, 1), (1, "s1", 2, 5), (2, "s2", 20000, 7)], READING)
    timed = df.select("id", "vc", F.timestamp_millis("ts").alias("t"))
    out = time_windows(timed, ["id"], "t", "10 seconds", [sum_as_text("vc").alias("result")])
    assert rows(out, "id", "result") == [("s1", "6"), ("s2", "7")]


def test_command_line_runs_a_job(spark, data_dir):
    import tempfile

    from sluice.__main__ import main
    from sluice.jobs import JOB_NAMES, job

    assert all(callable(job(n)) for n in JOB_NAMES)
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/result"
    main(["word_count_batch", f"{data_dir}/sf0.001", out])
    assert spark.read.parquet(out).count() == job("word_count_batch")(spark, f"{data_dir}/sf0.001").count()
