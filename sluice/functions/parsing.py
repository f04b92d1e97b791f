"""Strict text parsing as column expressions.

Sensor lines arrive as ``id,ts,vc`` text.  A line is accepted only when it
would parse as Java's ``String.split(",")`` followed by ``Long.valueOf`` and
``Integer.valueOf``: at least three fields once trailing empty fields are
dropped, an optional sign and ASCII digits only, no spaces or decimals, and
values within the target width.  Everything stays in the JVM (regex and
``try_cast``), so parsing runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits, anchored at the very end of input:
# "\z" rather than "$", because "$" also matches before a final line
# terminator and would accept "12\r".
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: str | Column, bits: int = 32) -> Column:
    """Parse text as a signed integer of ``bits`` (32 or 64); null if invalid.

    Accepts ``+5``, ``-0`` and leading zeros; rejects blanks, spaces,
    decimals, hex, non-ASCII digits and values outside the range.
    """
    t = _col(text)
    target = "int" if bits == 32 else "bigint"
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast(target))


def split_fields(text: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty fields (limit -1)."""
    return F.split(_col(text), sep, -1)


def sensor_line_fields(text: str | Column) -> dict[str, Column]:
    """Columns ``id``, ``ts``, ``vc`` and ``ok`` of an ``id,ts,vc`` line.

    ``ok`` is true when the line parses.  Fields beyond the third are
    ignored; the id is kept exactly, possibly empty.  Trailing empty fields
    never matter: an accepted line has non-empty second and third fields.
    """
    parts = split_fields(text)
    ts = strict_int(F.get(parts, 1), 64)
    vc = strict_int(F.get(parts, 2), 32)
    ok = F.coalesce(ts.isNotNull() & vc.isNotNull(), F.lit(False))
    return {"id": F.get(parts, 0), "ts": ts, "vc": vc, "ok": ok}


def reject_reason(text: str | Column) -> Column:
    """Why a sensor line was rejected (null when it parses)."""
    t = _col(text)
    parts = split_fields(t)
    n = F.size(parts)
    f2, f3 = F.get(parts, 1), F.get(parts, 2)
    return (F.when(t.isNull(), F.lit("null value"))
            .when(n < 3, F.lit("missing field"))
            .when(~f2.rlike(SIGNED_DIGITS), F.lit("ts not an integer"))
            .when(f2.try_cast("bigint").isNull(), F.lit("ts out of range"))
            .when(~f3.rlike(SIGNED_DIGITS), F.lit("vc not an integer"))
            .when(f3.try_cast("int").isNull(), F.lit("vc out of range")))


def parse_sensor_lines(df, value: str = "value", keep: list[str] | None = None):
    """Split a frame of lines into (accepted readings, rejected lines).

    Accepted rows carry ``keep`` columns plus ``id, ts, vc``; rejected rows
    carry ``keep`` columns, the raw ``value`` and a ``reason``.
    """
    keep = list(keep or [])
    f = sensor_line_fields(value)
    tagged = df.select(*keep, F.col(value).alias("_line"),
                       f["id"].alias("id"), f["ts"].alias("ts"),
                       f["vc"].alias("vc"), f["ok"].alias("_ok"))
    good = tagged.where("_ok").select(*keep, "id", "ts", "vc")
    bad = tagged.where(~F.col("_ok")).select(
        *keep, F.col("_line").alias("value"),
        reject_reason(F.col("_line")).alias("reason"))
    return good, bad


def decode_utf8(binary: str | Column) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def valid_utf8(binary: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(binary).cast("string"))


def java_space_tokens(text: str | Column) -> Column:
    """Tokens of ``text.split(" ")`` as Java computes them.

    Splits on the single space character only; trailing empty tokens are
    dropped, so an all-space line gives no token, while an empty line gives
    one empty token.  Leading and doubled spaces give empty tokens.
    """
    t = _col(text)
    trimmed = F.rtrim(t)  # trims the space character only, tabs are kept
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
