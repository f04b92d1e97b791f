"""Streaming forms of the windowing, join, fold and timer operators.

These take streaming DataFrames and return streaming DataFrames; the
caller picks the sink, trigger and checkpoint.  Differences from the exact
per-row results of the bounded-table operators are inherent to
micro-batches:

* Spark advances the watermark between micro-batches (not after every row)
  and its watermark is ``max - delay`` where the per-row form uses
  ``max - delay - 1``; windows close on the same rows, and timers are
  registered 1 ms later to fire on the same watermark;
* processing time is one value per micro-batch;
* a key's rows of one micro-batch are handled by one task (keyed state).

Event-time columns are ``timestamp``; use ``timestamp_millis`` on epoch ms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(df: DataFrame) -> None:
    conf = df.sparkSession.conf
    if conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


# -- windows --------------------------------------------------------------------

def window_aggregate_stream(events: DataFrame, keys: Sequence[str], time_col: str, size: str,
                            delay_ms: int, aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Tumbling (or sliding) event-time windows closed by a watermark.

    Write in ``append`` mode to emit each window once, when the watermark
    passes its end; rows for closed windows are dropped.  Spark closes a
    window once ``max - delay > end``, one millisecond after the rule
    ``max - delay - 1 >= end - 1`` of the per-row form, so the watermark is
    declared with ``delay_ms - 1``; windows then close on the same
    micro-batch row.  For allowed lateness, pass ``delay_ms = disorder +
    lateness`` and write in ``update`` mode: a window then re-emits while
    late rows still arrive.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    declared = f"{max(delay_ms - 1, 0)} milliseconds"
    out = events.withWatermark(time_col, declared).groupBy(*keys, w.alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "w")])


def window_join_stream(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                       right_time: str, size_ms: int, delay: str) -> DataFrame:
    """Pairs with equal keys in the same tumbling window of ``size_ms``.

    The window start joins the two sides; the implied time range (both
    times within one window) lets Spark drop a side's state once the
    watermark has passed it.
    """
    size = f"{size_ms} milliseconds"
    lw = (left.withColumn("window_start", F.window(left_time, size).start)
          .withWatermark(left_time, delay).alias("_l"))
    rw = (right.withColumn("window_start", F.window(right_time, size).start)
          .withWatermark(right_time, delay).alias("_r"))
    span = F.expr(f"INTERVAL {size_ms} MILLISECONDS")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in [*keys, "window_start"]] + [
        F.col(f"_r.{right_time}") > F.col(f"_l.{left_time}") - span,
        F.col(f"_r.{right_time}") < F.col(f"_l.{left_time}") + span]
    joined = lw.join(rw, on=cond, how="inner")
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], F.col("_l.window_start"),
                         *[F.col(f"_r.{c}") for c in right.columns if c not in keys])


def interval_join_stream(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                         right_time: str, lower_ms: int, upper_ms: int, delay: str) -> DataFrame:
    """Pairs with equal keys and ``l + lower <= r <= l + upper``; state bounded by the range."""
    lw = left.withWatermark(left_time, delay).alias("_l")
    rw = right.withWatermark(right_time, delay).alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys] + [
        F.col(f"_r.{right_time}") >= F.col(f"_l.{left_time}") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"),
        F.col(f"_r.{right_time}") <= F.col(f"_l.{left_time}") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")]
    joined = lw.join(rw, on=cond, how="inner")
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns],
                         *[F.col(f"_r.{c}") for c in right.columns if c not in keys])


# -- keyed running folds ----------------------------------------------------------

FOLD_STATE = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("sum", T.LongType()),
    T.StructField("has_sum", T.BooleanType()), T.StructField("max", T.LongType()),
    T.StructField("first_ts", T.LongType()), T.StructField("best_has", T.BooleanType()),
    T.StructField("best_vc", T.LongType()), T.StructField("best_seq", T.LongType()),
    T.StructField("best_ts", T.LongType())])

FOLD_OUT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("first_ts", T.LongType()),
    T.StructField("vc_sum", T.LongType()), T.StructField("vc_max", T.LongType()),
    T.StructField("best_seq", T.LongType()), T.StructField("best_ts", T.LongType()),
    T.StructField("best_vc", T.LongType())])


def _fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        n0, s0, has0, mx0, first_ts, bhas, bvc, bseq, bts = state.get
    else:
        n0, s0, has0, mx0 = 0, 0, False, None
        first_ts = int(rows["ts"].iloc[0])
        bhas, bvc, bseq, bts = False, None, int(rows["seq"].iloc[0]), first_ts
    vc = rows["vc"].astype("float64").to_numpy()
    seqs = rows["seq"].to_numpy(dtype="int64")
    tss = rows["ts"].to_numpy(dtype="int64")
    valid = ~np.isnan(vc)
    csum = s0 + np.cumsum(np.where(valid, vc, 0)).astype("int64")
    has = has0 | (np.cumsum(valid) > 0)
    run_max = np.fmax.accumulate(np.where(valid, vc, np.nan))
    if mx0 is not None:
        run_max = np.fmax(run_max, mx0)
    out_best = []
    for v, ok, sq, t in zip(vc, valid, seqs, tss):
        if ok and (not bhas or v > bvc):
            bhas, bvc, bseq, bts = True, int(v), int(sq), int(t)
        out_best.append((bseq, bts, bvc if bhas else None))
    n = n0 + np.arange(1, len(rows) + 1)
    state.update((int(n[-1]), int(csum[-1]), bool(has[-1]),
                  None if np.isnan(run_max[-1]) else int(run_max[-1]),
                  first_ts, bhas, bvc, bseq, bts))
    vc_sum = pd.Series(csum, dtype="Int64").where(pd.Series(has), pd.NA)
    vc_max = pd.Series(run_max, dtype="Float64").astype("Int64")
    yield pd.DataFrame({
        "seq": seqs, "id": key[0], "ts": tss, "vc": rows["vc"].astype("Int32").to_numpy(),
        "n": n, "first_ts": first_ts, "vc_sum": vc_sum.to_numpy(), "vc_max": vc_max.to_numpy(),
        "best_seq": [b[0] for b in out_best], "best_ts": [b[1] for b in out_best],
        "best_vc": pd.array([b[2] for b in out_best], dtype="Int64")})


def running_fold_stream(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per-key running count, vc sum, vc max and arg-max row, one row per reading.

    Readings (``seq, id, ts, vc``) must reach the stream in ``seq`` order
    across micro-batches; within one they are sorted by ``seq``.  Sums are
    64-bit; null vc are skipped.  Write in ``append`` mode.
    """
    _use_rocksdb(readings)
    return readings.select("seq", F.col(key).alias("id"), "ts", "vc").groupBy("id") \
        .applyInPandasWithState(_fold, FOLD_OUT, FOLD_STATE, "append", GroupStateTimeout.NoTimeout)


COUNT_STATE = T.StructType([T.StructField("n", T.LongType()),
                            T.StructField("tail_vc", T.ArrayType(T.LongType())),
                            T.StructField("tail_seq", T.ArrayType(T.LongType()))])
COUNT_OUT = T.StructType([T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
                          T.StructField("first_seq", T.LongType()), T.StructField("n", T.IntegerType()),
                          T.StructField("vc_sum", T.LongType())])


def count_window_stream(readings: DataFrame, size: int, slide: int) -> DataFrame:
    """Count windows per key: at every ``slide``-th reading, the last ``size``.

    With ``slide == size`` these are consecutive full blocks (an incomplete
    last block is never emitted); otherwise windows of up to ``size``
    readings ending at every ``slide``-th one.  State keeps only the last
    ``size - 1`` readings of a key.
    """
    _use_rocksdb(readings)

    def step(key, batches, state: GroupState):
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        n0, tail_vc, tail_seq = state.get if state.exists else (0, [], [])
        vcs = list(tail_vc) + [None if pd.isna(v) else int(v) for v in rows["vc"]]
        seqs = list(tail_seq) + [int(s) for s in rows["seq"]]
        start = len(tail_vc)
        out = []
        for i in range(start, len(vcs)):
            number = n0 + (i - start) + 1
            if number % slide == 0 and (slide != size or number >= size):
                lo = max(0, i - size + 1)
                window = [v for v in vcs[lo:i + 1] if v is not None]
                out.append((key[0], seqs[i], seqs[lo], i - lo + 1, sum(window) if window else None))
        keep = size - 1
        state.update((n0 + len(rows), vcs[-keep:] if keep else [], seqs[-keep:] if keep else []))
        yield pd.DataFrame(out, columns=["id", "seq", "first_seq", "n", "vc_sum"]).astype(
            {"seq": "int64", "first_seq": "int64", "n": "int32", "vc_sum": "Int64"})

    return readings.select("id", "seq", "vc").groupBy("id").applyInPandasWithState(
        step, COUNT_OUT, COUNT_STATE, "append", GroupStateTimeout.NoTimeout)


# -- timers -----------------------------------------------------------------------

class EventTimeTimers(StatefulProcessor):
    """Registers a timer ``offset_ms`` after each row's event time; emits firings."""

    def __init__(self, event_col: str, offset_ms: int):
        self.event_col = event_col
        self.offset_ms = offset_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        for pdf in rows:
            col = pdf[self.event_col]
            if str(col.dtype).startswith("datetime64"):
                ms = col.astype("datetime64[ms]").astype("int64")
            else:
                ms = col.astype("int64")
            for t in set(int(v) + self.offset_ms for v in ms):
                # one millisecond later than the per-row form: Spark's
                # watermark does not subtract the extra millisecond
                self.handle.registerTimer(t + 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        t = expiredTimerInfo.getExpiryTimeInMs() - 1
        yield pd.DataFrame({"id": [key[0]], "timer_ms": [t]})

    def close(self) -> None:
        pass


def event_time_timer_stream(events: DataFrame, key: str, time_col: str, delay: str,
                            offset_ms: int) -> DataFrame:
    """Per-key event-time timers ``offset_ms`` after each row, fired by the watermark."""
    _use_rocksdb(events)
    return (events.withWatermark(time_col, delay).groupBy(key)
            .transformWithStateInPandas(statefulProcessor=EventTimeTimers(time_col, offset_ms),
                                        outputStructType="id string, timer_ms long",
                                        outputMode="Append", timeMode="EventTime"))


LATE_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                         T.StructField("event_ms", T.LongType()), T.StructField("wm_before", T.LongType()),
                         T.StructField("window_start_ms", T.LongType()),
                         T.StructField("class", T.StringType())])


def lateness_tag_stream(events: DataFrame, *, key: str, time_col: str, size_ms: int,
                        delay_ms: int, lateness_ms: int) -> DataFrame:
    """Tag every row ``on_time``, ``accepted_late`` or ``too_late`` as it arrives.

    The first stage of a two-stage late-data pipeline: Spark drops rows
    behind the watermark before a windowed aggregate sees them, so this
    stage (a keyed operator without timeouts, which does receive them)
    classifies each row against the watermark of its micro-batch and its
    window, and the caller routes the classes to separate outputs (for
    example a sink partitioned by ``class``).  A second query aggregates
    the accepted rows.  Rows need ``seq``, ``key`` and ``time_col``.
    """
    _use_rocksdb(events)

    def tag(k, batches, state: GroupState):
        wm_spark = state.getCurrentWatermarkMs()
        # Spark's watermark is max - delay; the per-row rule uses max - delay - 1,
        # and before the first advance there is none
        wm = None if wm_spark <= 0 else wm_spark - 1
        for pdf in batches:
            col = pdf[time_col]
            ms = col.astype("datetime64[ms]").astype("int64") if str(col.dtype).startswith("datetime64") \
                else col.astype("int64")
            start = ms - (ms % size_ms)
            close = start + size_ms - 1
            if wm is None:
                cls = pd.Series("on_time", index=pdf.index)
            else:
                cls = pd.Series(np.where(wm < close, "on_time",
                                         np.where(wm < close + lateness_ms, "accepted_late", "too_late")),
                                index=pdf.index)
            yield pd.DataFrame({"seq": pdf["seq"].astype("int64"), "id": k[0], "event_ms": ms,
                                "wm_before": wm, "window_start_ms": start, "class": cls})

    return (events.withWatermark(time_col, f"{delay_ms} milliseconds")
            .select("seq", F.col(key).alias("id"), time_col).groupBy("id")
            .applyInPandasWithState(tag, LATE_OUT, T.StructType([T.StructField("x", T.IntegerType())]),
                                    "append", GroupStateTimeout.NoTimeout))


ROW_LATE_OUT = T.StructType([T.StructField("side", T.StringType()), T.StructField("seq", T.LongType()),
                             T.StructField("id", T.StringType()), T.StructField("event_ms", T.LongType()),
                             T.StructField("wm_before", T.LongType()), T.StructField("late", T.BooleanType())])


def joint_late_rows_stream(sides: dict[str, DataFrame], *, key: str, time_col: str,
                           delay_ms: int = 0) -> DataFrame:
    """Tag rows of several streams that are behind their joint watermark.

    Each side keeps its own watermark (``max - delay``); Spark combines
    them by taking the smallest, which is the joint watermark a two-input
    join uses.  A row is late when its own time is behind it (in the
    per-row form, ``max - delay - 1``).  The tagged rows feed per-side late
    outputs and, filtered to on-time rows, a second query that joins them.
    Each side needs ``seq``, ``key`` and ``time_col``.
    """
    _use_rocksdb(next(iter(sides.values())))
    parts = [df.withWatermark(time_col, f"{delay_ms} milliseconds")
             .select(F.lit(name).alias("side"), "seq", F.col(key).alias("id"), time_col)
             for name, df in sides.items()]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)

    def tag(k, batches, state: GroupState):
        wm_spark = state.getCurrentWatermarkMs()
        wm = None if wm_spark <= 0 else wm_spark - 1
        for pdf in batches:
            col = pdf[time_col]
            ms = col.astype("datetime64[ms]").astype("int64") if str(col.dtype).startswith("datetime64") \
                else col.astype("int64")
            late = pd.Series(False, index=pdf.index) if wm is None else (ms < wm)
            yield pd.DataFrame({"side": pdf["side"], "seq": pdf["seq"].astype("int64"), "id": k[0],
                                "event_ms": ms, "wm_before": wm, "late": late})

    return merged.groupBy("id").applyInPandasWithState(
        tag, ROW_LATE_OUT, T.StructType([T.StructField("x", T.IntegerType())]), "append",
        GroupStateTimeout.NoTimeout)


def keyed_fold_stream(events: DataFrame, key: str, order: str, step, state_schema: str,
                      out_schema: str, init) -> DataFrame:
    """Fold each key's rows in ``order`` with a user function, across micro-batches.

    ``step(acc, row) -> (acc, out_row_or_None)`` is called for every row of
    the key in order; ``init(row)`` seeds the accumulator from the key's
    first row.  The accumulator is a tuple matching ``state_schema`` and is
    kept in keyed state; emitted rows are tuples matching ``out_schema``.
    This is the general reduce of the stream API; prefer the column forms
    (running sums, maxima, arg-max) when they express the fold, since those
    stay parallel within a hot key.
    """
    _use_rocksdb(events)
    out_type = T.StructType.fromDDL(out_schema)
    state_type = T.StructType.fromDDL(state_schema)
    names = [f.name for f in out_type.fields]

    def run(k, batches, state: GroupState):
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        acc = state.get if state.exists else None
        out = []
        for rec in rows.to_dict("records"):
            if acc is None:
                acc, emitted = init(rec)
            else:
                acc, emitted = step(acc, rec)
            if emitted is not None:
                out.append(emitted)
        state.update(tuple(acc))
        yield pd.DataFrame(out, columns=names)

    return events.groupBy(key).applyInPandasWithState(
        run, out_type, state_type, "append", GroupStateTimeout.NoTimeout)


def processing_time_window_stream(events: DataFrame, keys: Sequence[str], size: str,
                                  aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Windows of processing time: rows are stamped when their micro-batch runs.

    The stamp is one value per micro-batch (``current_timestamp``); a
    zero-delay watermark on it closes each window once the clock has passed
    it, so ``append`` mode emits every window once.
    """
    stamped = events.withColumn("proc_time", F.current_timestamp())
    w = F.window("proc_time", size, slide) if slide else F.window("proc_time", size)
    out = stamped.withWatermark("proc_time", "0 seconds").groupBy(*keys, w.alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "w")])
