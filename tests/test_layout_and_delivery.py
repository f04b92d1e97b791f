"""Layout invariants, sinks read back, and restartable streams."""
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluice.plans import delivery
from sluice.sinks.text import read_bucketed_text, write_bucketed_text
from sluice.sources.feeds import line_feed_stream
from sluice.streaming.wordcount import running_word_count_batches
from sluice.streaming.jobs import kafka_messages


@pytest.mark.parametrize("odd", [[], ["", "a\rb,1,2"]], ids=["usual lines", "empty and with a carriage return"])
def test_hourly_files_names_and_contents(spark, odd):
    root = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    values = ["s1,1,2", "s2,3,null", " s1\t,4,5 ", '"s1",1,1', "s'1\\,1,1", 'a"b,1,1', "#s,1,1", "é\u200b,1,1", *odd]
    rows = [(f"2026-03-02 0{i % 2}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "bucket string, value string")
    for run in (1, 2):  # the second write adds to folders that exist
        write_bucketed_text(df, f"{root}/out", f"{root}/staging{run}", max_bytes=10)
        assert sorted(os.listdir(f"{root}/out")) == ["2026-03-02 00", "2026-03-02 01"]
        names = [n for _, _, files in os.walk(f"{root}/out") for n in files if not n.startswith(".")]
        assert len(names) == len(rows) * run
        assert all(n.startswith("example-") and n.endswith(".log") for n in names)
        back = sorted(tuple(r) for r in read_bucketed_text(spark, f"{root}/out").collect())
        assert back == sorted(rows * run)


def test_kafka_messages_keys_and_ids(spark):
    lines = spark.createDataFrame([(1, "s1,1,10"), (2, ",x"), (3, "nocomma"), (4, "")],
                                  "seq long, value string")
    keyed = {r.record_id: (bytes(r.key), bytes(r.value))
             for r in kafka_messages(lines, "ws", keyed=True).collect()}
    assert keyed["sensor_lines:1"] == (b"s1", b"s1,1,10")
    assert keyed["sensor_lines:2"][0] == b""
    assert keyed["sensor_lines:3"][0] == b"nocomma"
    assert keyed["sensor_lines:4"][0] == b""
    plain = kafka_messages(lines, "ws", keyed=False).select("key").collect()
    assert all(r.key is None for r in plain)


def test_line_ingest_quarantine_is_complementary(spark, data_dir):
    folder = f"{data_dir}/odd"
    landed = delivery.run_sensor_line_ingest(spark, folder)
    good = spark.read.parquet(landed).where("status = 'accepted'").select("seq")
    bad = delivery.quarantined_lines(spark, landed)
    distinct = pd.read_parquet(f"{folder}/sensor_lines.parquet")["seq"].nunique()
    assert good.count() + bad.count() == distinct
    assert good.join(bad, "seq").count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_running_word_count_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    feed, out, state, ckpt = f"{root}/feed", f"{root}/out", f"{root}/state", f"{root}/ckpt"
    os.makedirs(feed)
    # made-up lines for the test; the second file continues the first
    first = pd.DataFrame({"seq": [1, 2, 3], "value": ["a b a", "", "b  "]})
    second = pd.DataFrame({"seq": [4, 5], "value": ["a", "   "]})
    first.to_parquet(f"{feed}/chunk-00000.parquet")
    running_word_count_batches(line_feed_stream(spark, feed), out, state, ckpt).awaitTermination()
    second.to_parquet(f"{feed}/chunk-00001.parquet")
    running_word_count_batches(line_feed_stream(spark, feed), out, state, ckpt).awaitTermination()
    running_word_count_batches(line_feed_stream(spark, feed), out, state, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "pos", "word", "n").collect())
    assert got == [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "", 1),
                   (3, 0, "b", 2), (4, 0, "a", 3)]


def test_idle_feed_window_counts_brute_force(spark, data_dir):
    from sluice.plans.timers import idle_feed_window_counts
    folder = f"{data_dir}/odd"
    got = sorted((r.key, int(r.window_start.timestamp() * 1000), r.n)
                 for r in idle_feed_window_counts(spark, folder).collect())
    raw = pd.read_parquet(f"{folder}/number_lines.parquet").sort_values("seq")
    mx, counts = None, {}
    for v in raw["value"]:
        s = v if isinstance(v, str) else None
        ok = s is not None and s.lstrip("+-").isascii() and s.lstrip("+-").isdigit() \
            and len(s) - len(s.lstrip("+-")) <= 1 and -2**31 <= int(s) < 2**31
        if not ok:
            continue
        n = int(s)
        e = n * 1000
        start = e - (e % 10000)
        w = None if mx is None else mx - 1
        if w is None or w < start + 10000 - 1:
            key = n % 2 if n >= 0 else -((-n) % 2)
            counts[(key, start)] = counts.get((key, start), 0) + 1
        mx = e if mx is None else max(mx, e)
    assert got == sorted((k, s, c) for (k, s), c in counts.items())


def test_line_ingest_resumes_and_drops_copies_across_restarts(spark):
    from sluice.sources.tables import SENSOR_LINES
    from sluice.streaming.jobs import ingest_sensor_lines_stream
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    feed = f"{root}/feed"
    os.makedirs(feed)
    t = pd.Timestamp("2026-03-02 00:00:00", tz="UTC")
    # made-up feed lines for the test; seq 2 is captured twice, in both files, and seq 0 arrives late
    one = pd.DataFrame({"seq": [1, 2, 3], "feed": [0, 0, 1], "arrival_ts": [t] * 3,
                        "value": ["s1,1,10", "s2,2,20", "bad line"]})
    two = pd.DataFrame({"seq": [2, 4, 0], "feed": [0, 1, 1], "arrival_ts": [t] * 3,
                        "value": ["s2,2,20", "s1,4,+5", "s3,1,1"]})
    one.astype({"feed": "int32", "arrival_ts": "datetime64[us, UTC]"}).to_parquet(f"{feed}/a.parquet", index=False)

    def run():
        stream = spark.readStream.schema(SENSOR_LINES).parquet(feed)
        ingest_sensor_lines_stream(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()

    run()
    two.astype({"feed": "int32", "arrival_ts": "datetime64[us, UTC]"}).to_parquet(f"{feed}/b.parquet", index=False)
    run()
    run()
    landed = spark.read.parquet(f"{root}/out")
    got = sorted((r.seq, r.status) for r in landed.select("seq", "status").collect())
    assert got == [(0, "accepted"), (1, "accepted"), (2, "accepted"), (3, "quarantine"), (4, "accepted")]


def test_sensor_levels_follow_a_feed_that_stops_and_resumes(spark, monkeypatch):
    from sluice.sources.tables import SENSOR_LINES
    from sluice.streaming import levels
    monkeypatch.setattr(levels, "FOLD_EVERY", 2)
    root = tempfile.mkdtemp(prefix="levels-", dir="/tmp")
    os.makedirs(f"{root}/feed")
    # made-up feed lines for the test: old lines come late, one line comes twice and two are no readings
    batches = [[(1, "s1,10,1"), (2, "s2,20,2"), (3, "bad")], [(4, "s1,5,9"), (2, "s2,20,2"), (5, ",7,7")],
               [(6, "s1,10,3"), (3, "bad")], [(7, "s2,19,0")], [(8, "s3,1,1"), (9, "s1,1")]]
    seen = []
    for number, lines in enumerate(batches):
        rows = [(seq, 0, None, value) for seq, value in lines]
        spark.createDataFrame(rows, SENSOR_LINES).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        levels.sensor_levels_stream(spark.readStream.schema(SENSOR_LINES).parquet(f"{root}/feed"),
                                    f"{root}/levels", f"{root}/bad", f"{root}/ckpt").awaitTermination()
        table = levels.current_levels(spark, f"{root}/levels")
        seen.append(sorted(tuple(r) for r in table.select("id", "seq", "ts", "vc").collect()))
    assert seen[0] == [("s1", 1, 10, 1), ("s2", 2, 20, 2)]
    assert seen[1] == [("", 5, 7, 7), *seen[0]]
    assert seen[2] == seen[3] == [("", 5, 7, 7), ("s1", 6, 10, 3), ("s2", 2, 20, 2)]
    assert seen[4] == [*seen[3], ("s3", 8, 1, 1)]
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/bad").collect()) == [3, 9]


def test_hourly_text_stream_writes_each_line_once(spark):
    from sluice.sinks.text import hourly_text_stream
    root = tempfile.mkdtemp(prefix="hourly-stream-", dir="/tmp")
    feed = f"{root}/feed"
    os.makedirs(feed)
    pd.DataFrame({"bucket": ["2026-03-02 00", "2026-03-02 01"], "value": ["s1,1,2", "s2,3,4"]}) \
        .to_parquet(f"{feed}/a.parquet", index=False)
    stream = spark.readStream.schema("bucket string, value string").parquet(feed)
    q = hourly_text_stream(stream, f"{root}/out", f"{root}/ckpt", roll_seconds=1)
    q.processAllAvailable()
    q.stop()
    back = sorted(tuple(r) for r in read_bucketed_text(spark, f"{root}/out").collect())
    assert back == [("2026-03-02 00", "s1,1,2"), ("2026-03-02 01", "s2,3,4")]


def test_jdbc_append_fails_after_its_retries_without_a_database(spark):
    # no database is started: an unknown JDBC URL makes every attempt fail
    from pyspark.errors import StreamingQueryException

    from sluice.streaming.jobs import jdbc_append_stream
    root = tempfile.mkdtemp(prefix="jdbc-", dir="/tmp")
    feed = f"{root}/feed"
    os.makedirs(feed)
    pd.DataFrame({"id": ["s1"], "ts": [1], "vc": [2]}).to_parquet(f"{feed}/a.parquet", index=False)
    stream = spark.readStream.schema("id string, ts long, vc long").parquet(feed)
    q = jdbc_append_stream(stream, "jdbc:nosuchdb:nowhere", "ws", f"{root}/ckpt",
                           trigger={"availableNow": True})
    try:
        q.awaitTermination()
        failed = False
    except StreamingQueryException:
        failed = True
    assert failed
