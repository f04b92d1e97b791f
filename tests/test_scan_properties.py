"""Property tests: the blocked scans give the sequential answer for any
block width and any input partitioning."""
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators.scan import neighbor, prefix_scan

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
              st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(min_value=1, max_value=40),
       parts=st.integers(min_value=1, max_value=5))
def test_scan_equals_sequential_fold(spark, rows, width, parts):
    data = [(i * 2 - 30, k, v) for i, (k, v) in enumerate(rows)]  # negative seq values included
    df = spark.createDataFrame(data, "seq long, k string, v int").repartition(parts)
    out = prefix_scan(df, ["k"], ["seq"], {"s": ("sum", F.col("v").cast("bigint")),
                                           "m": ("max", F.col("v")),
                                           "c": ("count", F.lit(1))},
                      blocks=(-30, width))
    nxt = neighbor(df, ["k"], ["seq"], ["v", "seq"], direction=1, blocks=(-30, width))
    got = {r.seq: (r.s, r.m, r.c) for r in out.collect()}
    got_next = {r.seq: r.next_seq for r in nxt.collect()}
    state, last = {}, {}
    exp, exp_next = {}, {}
    for seq, k, v in data:
        s, m, c = state.get(k, (None, None, 0))
        if v is not None:
            s = v if s is None else s + v
            m = v if m is None else max(m, v)
        state[k] = (s, m, c + 1)
        exp[seq] = state[k]
        if k in last:
            exp_next[last[k]] = seq
        last[k] = seq
    for seq in exp:
        exp_next.setdefault(seq, None)
    assert got == exp
    assert got_next == exp_next
