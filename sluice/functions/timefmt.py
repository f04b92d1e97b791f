"""Time helpers: epoch milliseconds, UTC text and aligned windows.

Event time is carried as epoch milliseconds (``bigint``) and converted to
``timestamp`` only for output.  Window arithmetic is done on integers so it
is exact to the millisecond and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the window-process report and of the file buckets.
MILLIS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
HOUR_BUCKET_PATTERN = "yyyy-MM-dd HH"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ms(ts: str | Column, scale: int = 1, offset_ms: int = 0) -> Column:
    """Event time in epoch ms from a numeric field: ``ts * scale + offset``."""
    c = _col(ts).cast("bigint")
    if scale != 1:
        c = c * F.lit(scale)
    if offset_ms:
        c = c + F.lit(offset_ms)
    return c


def millis_to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds as a ``timestamp``."""
    return F.timestamp_millis(_col(ms))


def ts_to_millis(ts: str | Column) -> Column:
    """A ``timestamp`` as epoch milliseconds (truncating micros)."""
    return F.unix_millis(_col(ts))


def window_start_ms(ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window ``[start, start + size)`` holding ``ms``.

    Floor division keeps negative times in the right window
    (``-1`` lies in ``[-size, 0)``).
    """
    m = _col(ms) - F.lit(offset_ms)
    return (m - F.pmod(m, F.lit(size_ms))) + F.lit(offset_ms)


def utc_text(ts: str | Column, pattern: str) -> Column:
    """A timestamp in UTC, whatever the session's time zone.

    ``pattern`` is the beginning of :data:`MILLIS_PATTERN` down to some unit.
    The clock time is counted from the epoch without a time zone, so the hours
    that a zone skips or repeats when its clocks change come out right.
    """
    if not MILLIS_PATTERN.startswith(pattern):
        raise ValueError(f"{pattern!r} is not the beginning of {MILLIS_PATTERN!r}")
    micros = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(_col(ts))
    wall = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + micros).cast("string")
    # The text ends after the last digit of the fraction that is not zero.
    whole, fraction = F.substring_index(wall, ".", 1), F.split_part(wall, F.lit("."), F.lit(2))
    full = F.concat(whole, F.lit("."), F.rpad(fraction, 3, "0"))
    return F.substring(full, F.lit(1), F.length(full) - F.lit(len(MILLIS_PATTERN) - len(pattern)))


def utc_text_ms(ms: str | Column, pattern: str) -> Column:
    """Format epoch milliseconds in UTC."""
    return utc_text(millis_to_ts(ms), pattern)
