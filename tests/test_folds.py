"""Order-dependent folds, samples, frequent values and the grid layout, each against a plain loop.

All rows are made up for these tests. One sensor holds most of them, and blocks
are small, so its rows are spread over many.
"""
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sluice.operators.frequent import most_frequent
from sluice.operators.windows import sliding_maximum, sliding_windows, window_samples
from sluice.plans import levels, windows


def sensor_rows(seed, n=1500, low=-300, high=2000):
    rng = random.Random(seed)
    ids = ["s1"] * 8 + ["s2", "s3", "a b", ""]
    values = [None if rng.random() < 0.02 else 2_000_000_000 if rng.random() < 0.002 else rng.randint(low, high) for _ in range(n)]
    return [(i, rng.choice(ids), v) for i, v in enumerate(values)]


def by_sensor(rows):
    found = defaultdict(list)
    for row in rows:
        found[row[1]].append(row)
    return found


def alarms(readings, limit):
    """The alarms as a loop over each sensor's readings finds them."""
    first = {}
    for seq, sensor, ts, vc in readings:
        if None not in (sensor, ts, vc):
            first[sensor, ts, vc] = min(seq, first.get((sensor, ts, vc), seq))
    found = []
    for sensor in {key[0] for key in first}:
        on, row = None, 0
        for ts, seq, high in sorted((ts, seq, vc > limit) for (i, ts, vc), seq in first.items() if i == sensor):
            row = row + 1 if high == (on is None) else 0
            if on is None and row == 3:
                on, row = (seq, ts), 0
            elif on and row == 2:
                found.append((sensor, *on, seq, ts))
                on, row = None, 0
        if on:
            found.append((sensor, *on, None, None))
    return found


def test_alarms_equal_a_loop_and_fold_all_readings_once(spark, tmp_path):
    rng = random.Random(7)
    readings = [(i, rng.choice(["s1"] * 8 + ["s2", "", None]), rng.choice([None, *range(900)]), rng.choice([None, 1, 2, 3, 4])) for i in range(3000)]
    # Some readings are sent again under a new number, and some rows come twice.
    readings += [(3000 + i, *rng.choice(readings)[1:]) for i in range(300)] + readings[:100]
    spark.createDataFrame(readings, "seq long, id string, ts long, vc int").write.parquet(f"{tmp_path}/readings.parquet")
    found = levels.sensor_alarms(spark, str(tmp_path), limit=2)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(alarms(readings, 2), key=str)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # One pass over the readings and one over the summaries of the blocks; the rest is reused.
    assert plan.count("MapInArrow") == 2


def test_samples_do_not_depend_on_the_partitioning(spark):
    df = spark.range(4000).select("id", F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(300))).alias("t"))
    once = {tuple(r) for r in window_samples(df, "t", "10 seconds", 5, "id").collect()}
    again = {tuple(r) for r in window_samples(df.repartition(13), "t", "10 seconds", 5, "id").collect()}
    assert once == again and len(once) == 150
    other = {tuple(r) for r in window_samples(df, "t", "10 seconds", 5, "id", seed=1).collect()}
    assert len(once & other) < 20


def test_samples_draw_every_row_equally_often(spark):
    df = spark.range(40_000).select("id", F.timestamp_seconds(F.col("id").cast("long") / 20 * 10).alias("t"), (F.col("id") % 20).alias("place"))
    drawn = {r.place: r["count"] for r in window_samples(df, "t", "10 seconds", 5, "id").groupBy("place").count().collect()}
    assert len(drawn) == 20 and all(400 < n < 600 for n in drawn.values())


def test_sliding_maximum_equals_all_windows(spark):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), rng.choice([rng.randint(-200, 200), rng.randint(3000, 3100)]), rng.randint(0, 99)) for _ in range(300)]
    df = spark.createDataFrame(rows, "id string, s long, v int").withColumn("t", F.timestamp_seconds("s"))
    expected = {}
    for sensor, s, v in rows:
        for start in range((s // 10) * 10 - 50, (s // 10) * 10 + 10, 10):
            expected[sensor, start] = max(v, expected.get((sensor, start), v))
    got = sliding_maximum(df, ["id"], "t", "v", 60, 10).select("id", F.unix_seconds("window_start").alias("s"), "v").collect()
    assert {(r.id, r.s): r.v for r in got} == expected and len(got) == len(expected)


def test_sliding_sums_equal_all_windows_and_are_grouped_once(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), rng.choice([rng.randint(-50, 50), rng.randint(300, 310)]), rng.choice([None, 1, 5])) for _ in range(120)]
    df = spark.createDataFrame(rows, "id string, s long, v int").withColumn("t", F.timestamp_seconds("s"))
    expected = defaultdict(list)
    for sensor, s, v in rows:
        for start in range(s // 2 * 2 - 8, s // 2 * 2 + 2, 2):
            expected[sensor, start].append(v)
    found = sliding_windows(df, ["id"], "t", 10, 2, {"n": ("count", F.lit(1)), "total": ("sum", F.col("v").cast("bigint"))})
    got = {(r.id, r.s): (r.n, r.total) for r in found.select("id", F.unix_seconds("window_start").alias("s"), "n", "total").collect()}
    assert got == {k: (len(v), sum(x for x in v if x) if any(v) else None) for k, v in expected.items()}
    assert found.count() == len(expected)


@pytest.mark.parametrize("job", [windows.window_sliding_counts, windows.past_hour_peaks])
def test_windows_that_overlap_are_written_out_last(spark, tmp_path, job):
    spark.range(9).selectExpr("id AS seq", "'s1' AS id", "id AS ts", "1 AS vc", "0 AS feed", "timestamp_seconds(id) AS arrival_ts").write.parquet(
        f"{tmp_path}/readings.parquet")
    plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Window")] and "Expand" not in plan


def test_frequent_values_are_exact_with_tiny_tables(spark):
    rng = random.Random(7)
    words = [str(int(rng.paretovariate(0.6))) for _ in range(20_000)]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "w string").repartition(5)
    expected = sorted(Counter(words).items(), key=lambda x: (-x[1], x[0]))
    for k, held in ((20, 30), (300, 10), (10 ** 6, 50)):
        got = most_frequent(df, "w", k, held).collect()
        assert [(r["rank"], r.w, r.n) for r in got] == [(i + 1, *x) for i, x in enumerate(expected[:k])]
