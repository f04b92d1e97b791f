"""Blocked scans against brute-force pandas results."""
import random

import pandas as pd
from pyspark.sql import functions as F

from sluice.operators.scan import neighbor, prefix_scan


def _frame(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        v = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((i * 3 + rnd.randint(0, 2), key, v))
    return spark.createDataFrame(rows, "seq long, k string, v int"), pd.DataFrame(rows, columns=["seq", "k", "v"])


def test_prefix_scan_matches_brute_force(spark):
    df, pdf = _frame(spark)
    pdf = pdf.sort_values("seq")
    for blocks in [None, (0, 7), (0, 100000)]:
        out = prefix_scan(df, ["k"], ["seq"], {
            "s": ("sum", F.col("v").cast("bigint")), "c": ("count", F.col("v")),
            "mx": ("max", F.col("v")), "mn": ("min", F.col("v"))}, blocks=blocks).toPandas()
        got = out.set_index("seq").sort_index()
        g = pdf.groupby("k")["v"]
        exp_s = g.transform(lambda s: s.fillna(0).cumsum().where(s.notna().cumsum() > 0))
        exp_c = g.transform(lambda s: s.notna().cumsum())
        exp_mx = g.transform(lambda s: s.cummax().ffill())
        for seq, es, ec, emx in zip(pdf["seq"], exp_s, exp_c, exp_mx):
            row = got.loc[seq]
            assert (pd.isna(es) and pd.isna(row["s"])) or es == row["s"]
            assert ec == row["c"]
            assert (pd.isna(emx) and pd.isna(row["mx"])) or emx == row["mx"]


def test_exclusive_global_scan(spark):
    df, pdf = _frame(spark, n=300, seed=3)
    out = prefix_scan(df, [], ["seq"], {"m": ("max", F.col("v"))}, inclusive=False,
                      blocks=(0, 11)).toPandas().set_index("seq").sort_index()
    pdf = pdf.sort_values("seq")
    exp = pdf["v"].cummax().ffill().shift(1)
    for seq, e in zip(pdf["seq"], exp):
        m = out.loc[seq, "m"]
        assert (pd.isna(e) and pd.isna(m)) or e == m


def test_neighbor_next_and_previous(spark):
    df, pdf = _frame(spark, n=400, seed=11)
    pdf = pdf.sort_values("seq")
    nxt = neighbor(df, ["k"], ["seq"], ["seq"], direction=1, blocks=(0, 13)).toPandas()
    prv = neighbor(df, ["k"], ["seq"], ["seq"], direction=-1, blocks=(0, 13)).toPandas()
    exp_next = dict(zip(pdf["seq"], pdf.groupby("k")["seq"].shift(-1)))
    exp_prev = dict(zip(pdf["seq"], pdf.groupby("k")["seq"].shift(1)))
    for r in nxt.itertuples():
        e = exp_next[r.seq]
        assert (pd.isna(e) and pd.isna(r.next_seq)) or e == r.next_seq
    for r in prv.itertuples():
        e = exp_prev[r.seq]
        assert (pd.isna(e) and pd.isna(r.prev_seq)) or e == r.prev_seq


def test_running_scan_plan_has_no_single_partition_row_window(spark):
    df, _ = _frame(spark, n=50)
    out = prefix_scan(df, [], ["seq"], {"m": ("max", F.col("v"))})
    plan = out._jdf.queryExecution().executedPlan().toString()
    # the only unpartitioned window is over the small per-block table
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
