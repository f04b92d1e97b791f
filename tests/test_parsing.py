from pyspark.sql import functions as F

from sluice.functions.parsing import (
    decode_utf8, java_space_tokens, parse_sensor_lines, strict_int, valid_utf8)
from sluice.functions.timefmt import MILLIS_PATTERN, utc_text_ms, window_start_ms


def test_sensor_line_wire_formats(spark):
    lines = ["s1,1,10", "s1,2,20,extra", ",+3,-4", "s1,1", "s1, 1,2", "s1,1,2.0",
             "s1,1,2147483648", "s1,1,2\r", "", "s1,1,2,,,", "s1;1;2", "s1,-0,007",
             "s1,9223372036854775808,1"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    good, bad = parse_sensor_lines(df, keep=["seq"])
    got = {r.seq: (r.id, r.ts, r.vc) for r in good.collect()}
    assert got == {0: ("s1", 1, 10), 1: ("s1", 2, 20), 2: ("", 3, -4), 9: ("s1", 1, 2),
                   11: ("s1", 0, 7)}
    reasons = {r.seq: r.reason for r in bad.collect()}
    assert set(reasons) == {3, 4, 5, 6, 7, 8, 10, 12}
    assert reasons[3] == "missing field"
    assert reasons[6] == "vc out of range"
    assert reasons[12] == "ts out of range"


def test_strict_int_cases(spark):
    vals = ["48", "", " 12", "7.0", "abc", "2147483648", "+5", "-0", "١٢", "0x1F",
            "-2147483648", "00012"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = [r[0] for r in df.select(strict_int("value")).collect()]
    assert got == [48, None, None, None, None, None, 5, 0, None, None, -2147483648, 12]


def test_java_space_tokens(spark):
    cases = {"a  b  ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [],
             "hello java": ["hello", "java"], "a\tb ": ["a\tb"], "Mi mi,": ["Mi", "mi,"]}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: list(r.t) for r in df.select("value", java_space_tokens("value").alias("t")).collect()}
    assert got == cases


def test_utf8_decoding(spark):
    # made-up byte strings for the test: two invalid bytes and a cut multi-byte sequence
    df = spark.createDataFrame([(bytearray(b"\xff\xfes1,17\xc3"),), (bytearray(b"ok"),), (None,)],
                               "v binary")
    got = df.select(decode_utf8("v").alias("d"), valid_utf8("v").alias("ok")).collect()
    assert got[0].d == "��s1,17�" and got[0].ok is False
    assert got[1].d == "ok" and got[1].ok is True
    assert got[2].d is None


def test_window_start_and_utc_text(spark):
    df = spark.createDataFrame([(-1,), (0,), (9999,), (10000,)], "ms long")
    starts = [r[0] for r in df.select(window_start_ms(F.col("ms"), 10000)).collect()]
    assert starts == [-10000, 0, 0, 10000]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        txt = spark.range(1).select(utc_text_ms(F.lit(1772409610000), MILLIS_PATTERN)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert txt == "2026-03-02 00:00:10.000"
