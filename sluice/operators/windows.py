"""Time windows: tumbling, sliding, sessions and unkeyed windows.

Tumbling windows use Spark's ``F.window``; the grouping runs as a partial
aggregate before the shuffle, so a hot key only sends one partial row per
window and task.  Sliding windows are put together from panes.  Sessions are cut in one pass over the rows and stitched across blocks with
the blocked scans, which keep a hot key spread over many tasks (Spark's own
``session_window`` sorts each key in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.scan import _combine, _numeric, block_plan, neighbor, prefix_scan


def time_windows(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                 aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Aggregate per key and epoch-aligned window of a timestamp column.

    Returns ``keys``, ``window_start``, ``window_end`` and ``aggs``; with
    ``slide`` each row is in ``size / slide`` overlapping windows.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = df.groupBy(*keys, w.alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "w")])


_PARTIAL = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
_MERGE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, tie: str,
                 gap_ms: int, aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Per key, sessions of rows separated by more than ``gap_ms``.

    ``time_col`` is a timestamp or epoch-ms column; rows exactly ``gap_ms``
    apart share a session.  ``aggs`` maps output names to ``(kind, expr)``
    with kind ``count``, ``sum``, ``max`` or ``min``.  Returns ``keys``,
    ``session_start_us`` and ``session_last_us`` (epoch microseconds of the
    first and last row) and the aggregates.

    One pass over the rows: within each ``(key, block)`` of the time axis a
    window finds the gaps, and rows are summed into session *pieces* (a
    block's rows before its first gap form its head piece).  The piece table,
    one row per piece, is checkpointed to ``spark.checkpoint.dir``; the
    pieces are then stitched across blocks (a head piece continues the
    previous piece unless the gap before it is too long) with the blocked
    scans, and merged into sessions.
    """
    keys = list(keys)
    dtype = dict(df.dtypes)[time_col]
    if dtype.startswith("timestamp"):
        t_us = _numeric(F.col(time_col), dtype)
    else:
        t_us = F.col(time_col).cast("bigint") * F.lit(1000)
    names = list(aggs)
    d = df.select(*keys, tie, t_us.alias("_t"),
                  *[aggs[n][1].alias(f"_v{i}") for i, n in enumerate(names)])
    blocks = block_plan(d, F.col("_t"))
    lo, width = blocks
    d = d.withColumn("_b", F.floor((F.col("_t") - F.lit(lo)) / F.lit(width)).cast("bigint"))
    gap_us = F.lit(gap_ms * 1000)
    w = Window.partitionBy(*keys, "_b").orderBy("_t", tie)
    prev = F.lag("_t").over(w)
    body = d.withColumn("_prev", prev)
    starts = F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap_us), F.col("_t"))
    body = body.withColumn("_piece", F.max(starts).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = body.groupBy(*keys, "_b", "_piece").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        *[_PARTIAL[aggs[n][0]](f"_v{i}").alias(f"_p{i}") for i, n in enumerate(names)])
    pieces = pieces.checkpoint(eager=True)
    linked = neighbor(pieces, keys, ["_first"], ["_last"], direction=-1, blocks=blocks)
    opens = F.col("prev__last").isNull() | (F.col("_first") - F.col("prev__last") > gap_us)
    marked = prefix_scan(linked, keys, ["_first"],
                         {"_session": ("max", F.when(opens, F.col("_first")))}, blocks=blocks)
    out = marked.groupBy(*keys, "_session").agg(
        F.max("_last").alias("session_last_us"),
        *[_MERGE[aggs[n][0]](f"_p{i}").alias(n) for i, n in enumerate(names)])
    return out.select(*keys, F.col("_session").alias("session_start_us"), "session_last_us", *names)


def sliding_windows(df: DataFrame, keys: Sequence[str], time_col: str, size_s: int, slide_s: int,
                    aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Aggregate per key and window of ``size_s`` seconds, a new window every ``slide_s``.

    ``aggs`` maps output names to ``(kind, expr)`` as for :func:`gap_sessions`.
    ``size_s`` is a multiple of ``slide_s``; windows without rows are left out.
    Returns ``keys``, ``window_start``, ``window_end`` and the aggregates.

    Rows are first reduced to panes of one slide, and panes are cut into stretches
    as long as a window. A window that starts in a stretch is the end of that one
    and the beginning of the next, so each pane goes to two groups: to the windows
    of its own stretch, which it leaves one after the other, and to those of the
    stretch before, which it enters. Between two such changes all windows are
    alike. They are written out last and never grouped again, so memory grows
    with the panes and not with the windows that each is in.
    """
    keys, n = list(keys), size_s // slide_s
    if size_s % slide_s:
        raise ValueError("size_s must be a multiple of slide_s")
    slide_us = F.lit(slide_s * 1_000_000)
    at = F.unix_micros(F.col(time_col).cast("timestamp"))
    parts = {"_rows": ("count", F.lit(1)), **aggs}
    panes = df.withColumn("_pane", F.call_function("div", at - F.pmod(at, slide_us), slide_us)).groupBy(
        *keys, "_pane").agg(F.struct(*[_PARTIAL[kind](e).alias(f"v{i}") for i, (kind, e) in enumerate(parts.values())]).alias("_v"))
    # ``_end`` is the last start of a window before the change.
    pane, stretch = F.col("_pane"), F.col("_pane") - F.pmod("_pane", F.lit(n))
    changes = panes.select(*keys, "_v", F.inline(F.array(
        F.struct(stretch.alias("_stretch"), pane.alias("_end"), F.lit(True).alias("_leaves")),
        F.struct((stretch - n).alias("_stretch"), (pane - n).alias("_end"), F.lit(False).alias("_leaves")))))
    up = Window.partitionBy(*keys, "_stretch").orderBy("_end")
    down = Window.partitionBy(*keys, "_stretch").orderBy(F.desc("_end"))

    def merged(left: Window | None, entered: Window) -> Column:
        values = []
        for i, (name, (kind, _)) in enumerate(parts.items()):
            over = lambda leaves, w: _MERGE[kind](F.when(F.col("_leaves") == leaves, F.col(f"_v.v{i}"))).over(w)
            inside = over(False, entered)
            values.append((_combine(kind, over(True, left), inside) if left else inside).alias(name))
        return F.struct(*values)

    last = F.col("_stretch") + n - 1
    runs = changes.select(
        *keys, "_stretch", "_end", F.lag("_end").over(up).alias("_before"), F.lead("_end").over(up).isNull().alias("_is_last"),
        merged(down, up.rangeBetween(Window.unboundedPreceding, -1)).alias("_own"), merged(None, up).alias("_after"))
    found = runs.select(*keys, F.inline(F.array(
        F.struct((F.coalesce("_before", F.col("_stretch") - 1) + 1).alias("_from"), F.col("_end").alias("_to"), F.col("_own").alias("_of")),
        F.struct((F.col("_end") + 1).alias("_from"), F.when(F.col("_is_last"), last).alias("_to"), F.col("_after").alias("_of"))))).where(
        (F.col("_from") <= F.col("_to")) & (F.col("_of._rows") > 0))
    start = F.col("_start") * slide_us
    return found.select(*keys, "_of", F.explode(F.sequence("_from", "_to")).alias("_start")).select(
        *keys, F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + size_s * 1_000_000).alias("window_end"),
        *[F.col("_of")[name].alias(name) for name in aggs])


def sliding_maximum(df: DataFrame, keys: Sequence[str], time_col: str, value: str, size_s: int, slide_s: int) -> DataFrame:
    """Largest ``value`` per key and sliding window; see :func:`sliding_windows`."""
    return sliding_windows(df, keys, time_col, size_s, slide_s, {value: ("max", F.col(value))})


def window_samples(df: DataFrame, time_col: str, size: str, k: int, unique: str, seed: int = 0) -> DataFrame:
    """``k`` rows of every tumbling window, drawn at random; all of them if it has no more.

    A row's chance depends on the seed and its ``unique`` value alone, so the same
    rows are drawn however the input is divided. Every task passes on no more than
    ``k`` rows of a window. Adds ``window_start`` and ``n``, the rows in the window.
    """
    rows = df.withColumn("window_start", F.window(time_col, size).start)
    drawn = Window.partitionBy("window_start").orderBy(F.xxhash64(F.lit(seed), F.col(unique)), unique)
    sample = rows.withColumn("_place", F.row_number().over(drawn)).where(F.col("_place") <= k).drop("_place")
    return sample.join(rows.groupBy("window_start").agg(F.count("*").alias("n")), "window_start")
