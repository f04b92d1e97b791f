"""Readings matched to markers in time: results against plain loops, and how often rows are shuffled.

All rows are made up for these tests.
"""
import random
from collections import Counter

import pytest

from sluice.operators.joins import interval_totals
from sluice.operators.timers import unanswered_timers
from tests.conftest import rows


def sides(spark, seed=1, n=400):
    """Readings and markers with repeated rows, and some without an id, a time or a payload."""
    rng = random.Random(seed)
    ids = ["s1"] * 6 + ["s2", "S1", "", None]
    readings = [(i, rng.choice(ids), rng.choice([None, *range(-60, 60)])) for i in range(n)]
    markers = [(rng.choice(ids), rng.choice([None, *range(-70, 70)]), rng.choice([None, -5, 3, 2_000_000_000])) for _ in range(n // 3)]
    readings, markers = readings + readings[:40], markers + markers[:20]
    return (readings, markers, spark.createDataFrame(readings, "seq long, id string, ts long"),
            spark.createDataFrame(markers, "id string, ts long, payload int"))


@pytest.mark.parametrize("lower, upper", [(-5, 5), (0, 0), (2, 9), (-9, -2)])
def test_interval_totals_equal_a_loop(spark, lower, upper):
    readings, markers, left, right = sides(spark)
    expected = []
    for (seq, sensor, ts), copies in Counter(readings).items():
        if ts is None:
            continue
        near = [p for i, t, p in markers if i == sensor and t is not None and ts + lower <= t <= ts + upper]
        known = [p for p in near if p is not None]
        # Equal readings come out once, with the totals of all.
        expected.append((seq, sensor, ts, copies * len(near), copies * sum(known) if known else None, max(known, default=None)))
    got = interval_totals(left, right, ["id"], "ts", "payload", lower, upper)
    assert rows(got) == sorted(expected, key=lambda r: tuple((v is not None, v) for v in r))


def test_interval_totals_shuffle_rows_once(spark):
    _, _, left, right = sides(spark)
    plan = interval_totals(left, right, ["id"], "ts", "payload", -5, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_unanswered_timers_equal_a_loop(spark):
    readings, markers, left, right = sides(spark, seed=2)
    expected = {(i, ts, None if ts is None else ts + 3) for _, i, ts in readings if i is not None
                and not any(i == sensor and None not in (t, ts) and ts <= t < ts + 3 for sensor, t, _ in markers)}
    got = unanswered_timers(left.where("id IS NOT NULL"), right, ["id"], "ts", 3)
    assert rows(got) == sorted(expected, key=lambda r: tuple((v is not None, v) for v in r))


def test_unanswered_timers_shuffle_rows_once(spark):
    _, _, left, right = sides(spark)
    plan = unanswered_timers(left, right, ["id"], "ts", 3)._jdf.queryExecution().executedPlan().toString()
    # One for the rows of both sides together, three for the summaries of their blocks.
    assert plan.count("Exchange") == 4
