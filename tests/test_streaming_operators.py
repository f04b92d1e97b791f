"""Streaming operators fed file by file, compared with the known results."""
import os
import tempfile
import uuid

import pandas as pd
from pyspark.sql import functions as F

from sluice.streaming.operators import (
    count_window_stream, event_time_timer_stream, interval_join_stream, running_fold_stream,
    window_aggregate_stream, window_join_stream)


def _feed(frames):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for i, f in enumerate(frames):
        f.to_parquet(os.path.join(folder, f"part-{i:05d}.parquet"), index=False)
        os.utime(os.path.join(folder, f"part-{i:05d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(df, mode="append"):
    name = "t" + uuid.uuid4().hex[:8]
    q = (df.writeStream.format("memory").queryName(name).outputMode(mode)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.table(name)


def test_event_time_windows_close_with_the_watermark(spark):
    rows = [(0, 1000), (1, 9000), (2, 12999), (3, 5000), (4, 13000), (5, 6000), (6, 14999),
            (7, 7000), (8, 15000), (9, 8000), (10, 11000), (11, 23000), (12, 100000)]
    cuts = [0, 3, 5, 7, 9, 11, 12, 13]
    frames = [pd.DataFrame({"seq": [r[0] for r in rows[a:b]], "id": "s1",
                            "ms": [r[1] for r in rows[a:b]]}) for a, b in zip(cuts, cuts[1:])]
    src = _stream(spark, _feed(frames), "seq long, id string, ms long").select(
        "id", F.timestamp_millis("ms").alias("t"))
    out = _run(window_aggregate_stream(src, ["id"], "t", "10 seconds", 3000,
                                       [F.count(F.lit(1)).alias("n")]))
    got = sorted((int(r.window_start.timestamp() * 1000), r.n) for r in out.collect())
    assert got[:3] == [(0, 3), (10000, 5), (20000, 1)]


def test_stream_joins_match_the_batch_pairs(spark):
    # Spark's watermark starts at the epoch, so the times are moved 100 s later
    left = pd.DataFrame({"id": list("aabcdef"), "lseq": range(7),
                         "lms": [100000 + t for t in [1000, 2000, 3000, 4000, 5000, 4000, 0]]})
    right = pd.DataFrame({"id": list("aabcdef"), "rseq": range(7),
                          "rms": [100000 + t for t in [1000, 11000, 6000, 9000, 7000, 5000, 4000]]})
    ls = _stream(spark, _feed([left]), "id string, lseq long, lms long").select(
        "id", "lseq", F.timestamp_millis("lms").alias("lt"))
    rs = _stream(spark, _feed([right]), "id string, rseq long, rms long").select(
        "id", "rseq", F.timestamp_millis("rms").alias("rt"))
    wj = _run(window_join_stream(ls, rs, ["id"], "lt", "rt", 5000, "10 seconds"))
    assert sorted((r.id, r.lseq, r.rseq) for r in wj.collect()) == [
        ("a", 0, 0), ("a", 1, 0), ("d", 4, 4), ("f", 6, 6)]
    ij = _run(interval_join_stream(ls, rs, ["id"], "lt", "rt", -2000, 2000, "10 seconds"))
    assert sorted((r.id, r.lseq, r.rseq) for r in ij.collect()) == [
        ("a", 0, 0), ("a", 1, 0), ("d", 4, 4), ("e", 5, 5)]


def test_running_fold_across_batches(spark):
    frames = [pd.DataFrame({"seq": [0, 1, 2], "id": ["s1", "s1", "s2"], "ts": [1, 234, 2],
                            "vc": [1, 211, 2]}),
              pd.DataFrame({"seq": [3, 4, 5], "id": ["s2", "s3", "s1"], "ts": [1, 3, 999],
                            "vc": [21, 3, 211]})]
    src = _stream(spark, _feed(frames), "seq long, id string, ts long, vc long").withColumn(
        "vc", F.col("vc").cast("int"))
    out = _run(running_fold_stream(src))
    got = sorted((r.seq, r.first_ts, r.vc_sum, r.vc_max, r.best_ts) for r in out.collect())
    assert got == [(0, 1, 1, 1, 1), (1, 1, 212, 211, 234), (2, 2, 2, 2, 2), (3, 2, 23, 21, 1),
                   (4, 3, 3, 3, 3), (5, 1, 423, 211, 234)]


def test_count_windows_across_batches(spark):
    frames = [pd.DataFrame({"id": "s1", "seq": list(range(a, b)), "vc": list(range(a, b))})
              for a, b in [(1, 4), (4, 9), (9, 13)]]
    src = _stream(spark, _feed(frames), "id string, seq long, vc long")
    full = _run(count_window_stream(src, 5, 5))
    assert sorted(r.vc_sum for r in full.collect()) == [15, 40]
    src2 = _stream(spark, _feed(frames), "id string, seq long, vc long")
    sliding = _run(count_window_stream(src2, 5, 2))
    assert [r.vc_sum for r in sorted(sliding.collect(), key=lambda r: r.seq)] == [3, 10, 20, 30, 40, 50]


def test_event_time_timers_fire_once_per_pending_timer(spark):
    rows = [("s1", 1000), ("s1", 2000), ("s2", 3000), ("s1", 8000), ("s2", 8001), ("s1", 9000),
            ("zz", 100000)]
    frames = [pd.DataFrame({"id": [k], "ms": [m]}) for k, m in rows]
    src = _stream(spark, _feed(frames), "id string, ms long").select(
        "id", F.timestamp_millis("ms").alias("t"))
    out = _run(event_time_timer_stream(src, "id", "t", "3 seconds", 5000))
    got = sorted((r.id, r.timer_ms) for r in out.collect())
    # the last row moves the watermark to 97 s: every timer but its own has fired, once
    assert got == [("s1", 6000), ("s1", 7000), ("s1", 13000), ("s1", 14000),
                   ("s2", 8000), ("s2", 13001)]


def test_lateness_tags_match_the_per_row_rule(spark):
    from sluice.streaming.operators import lateness_tag_stream
    rows = [(0, 1000), (1, 9000), (2, 12999), (3, 5000), (4, 13000), (5, 6000), (6, 14999),
            (7, 7000), (8, 15000), (9, 8000), (10, 11000), (11, 23000)]
    cuts = [0, 3, 5, 7, 9, 11, 12]
    frames = [pd.DataFrame({"seq": [r[0] for r in rows[a:b]], "id": "s1",
                            "ms": [100000 + r[1] for r in rows[a:b]]}) for a, b in zip(cuts, cuts[1:])]
    src = _stream(spark, _feed(frames), "seq long, id string, ms long").select(
        "seq", "id", F.timestamp_millis("ms").alias("t"))
    out = _run(lateness_tag_stream(src, key="id", time_col="t", size_ms=10000, delay_ms=3000,
                                   lateness_ms=2000))
    got = {r.seq: r["class"] for r in out.collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time",
                   5: "accepted_late", 6: "on_time", 7: "accepted_late", 8: "on_time",
                   9: "too_late", 10: "on_time", 11: "on_time"}


def test_joint_watermark_late_rows(spark):
    from sluice.streaming.operators import joint_late_rows_stream
    base = 100000  # Spark's watermark starts at the epoch, so times are moved 100 s later
    left = [pd.DataFrame({"seq": range(6), "id": list("abcdz")[:1] + list("abcdz"),
                          "ms": [base + s * 1000 for s in [1, 2, 3, 4, 5, 20]]})]
    right = [pd.DataFrame({"seq": [0, 1], "id": ["a", "a"], "ms": [base + 1000, base + 11000]}),
             pd.DataFrame({"seq": [2, 3, 4], "id": ["b", "c", "d"],
                           "ms": [base + 6000, base + 9000, base + 7000]})]
    ls = _stream(spark, _feed(left), "seq long, id string, ms long").select(
        "seq", "id", F.timestamp_millis("ms").alias("t"))
    rs = _stream(spark, _feed(right), "seq long, id string, ms long").select(
        "seq", "id", F.timestamp_millis("ms").alias("t"))
    out = _run(joint_late_rows_stream({"left": ls, "right": rs}, key="id", time_col="t"))
    late = sorted((r.side, r.seq) for r in out.collect() if r.late)
    assert late == [("right", 2), ("right", 3), ("right", 4)]
    assert out.count() == 11


def test_keyed_fold_keeps_the_newest_ts_and_sums(spark):
    from sluice.streaming.operators import keyed_fold_stream
    frames = [pd.DataFrame({"seq": [0, 1, 2], "id": ["s1", "s1", "s2"], "ts": [1, 234, 2],
                            "vc": [1, 211, 2]}),
              pd.DataFrame({"seq": [3, 4], "id": ["s2", "s3"], "ts": [24, 3], "vc": [21, 3]})]
    src = _stream(spark, _feed(frames), "seq long, id string, ts long, vc long")

    def init(r):
        acc = (r["ts"], r["vc"])
        return acc, (r["seq"], r["id"], acc[0], acc[1])

    def step(acc, r):
        acc = (r["ts"], acc[1] + r["vc"])
        return acc, (r["seq"], r["id"], acc[0], acc[1])

    out = _run(keyed_fold_stream(src, "id", "seq", step, "ts long, vc long",
                                 "seq long, id string, ts long, vc long", init))
    assert sorted(tuple(r) for r in out.collect()) == [
        (0, "s1", 1, 1), (1, "s1", 234, 212), (2, "s2", 2, 2), (3, "s2", 24, 23), (4, "s3", 3, 3)]


def test_processing_time_windows_count_every_row(spark):
    from sluice.streaming.operators import processing_time_window_stream
    frames = [pd.DataFrame({"id": ["a", "b", "a"], "vc": [1, 2, 3]}),
              pd.DataFrame({"id": ["a"], "vc": [4]})]
    src = _stream(spark, _feed(frames), "id string, vc long")
    out = _run(processing_time_window_stream(src, ["id"], "10 seconds",
                                             [F.count(F.lit(1)).alias("n"), F.sum("vc").alias("s")]),
               mode="update")
    totals = {}
    for r in out.collect():  # update mode: keep each window's latest (largest) result
        totals[(r.id, r.window_start)] = max(totals.get((r.id, r.window_start), (0, 0)), (r.n, r.s))
    per_id = {}
    for (k, _), (n, s) in totals.items():
        per_id[k] = (per_id.get(k, (0, 0))[0] + n, per_id.get(k, (0, 0))[1] + s)
    assert per_id == {"a": (3, 8), "b": (1, 2)}


def test_rate_sequence_emits_each_index_once(spark):
    import time as clock

    from sluice.sources.generated import rate_sequence
    src = rate_sequence(spark, 10, 20, lambda i: F.concat(F.lit("number:"), i.cast("string")))
    name = "rate" + uuid.uuid4().hex[:8]
    q = (src.writeStream.format("memory").queryName(name).outputMode("append")
         .trigger(processingTime="200 milliseconds").start())
    try:
        deadline = clock.time() + 60
        while clock.time() < deadline and spark.table(name).count() < 10:
            clock.sleep(0.5)
        clock.sleep(1)
    finally:
        q.stop()
    values = sorted(r.value for r in spark.table(name).collect())
    assert values == sorted(f"number:{i}" for i in range(10))
