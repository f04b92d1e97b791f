"""Projections, routing, side outputs and merging of streams.

A routing step tags every row with the name of its output in one pass
(first matching rule wins); each output is then a filter on that tag, or
one write partitioned by it.  Merges are ``unionByName`` after explicit
casts, which keeps duplicates and never matches rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str = "main",
          out: str = "route") -> DataFrame:
    """Tag rows with the first rule whose predicate holds, else ``default``."""
    expr = None
    for name, predicate in rules:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def side_outputs(tagged: DataFrame, names: Sequence[str], col: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route of a tagged frame (persist the input when reused)."""
    return {n: tagged.where(F.col(col) == n) for n in names}


def split_by_predicates(df: DataFrame, branches: dict[str, Column],
                        out: str = "branch") -> DataFrame:
    """Independent branches: a row appears once per predicate it satisfies."""
    labels = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n))
                       for n, p in branches.items()])
    return df.withColumn(out, F.explode(F.array_compact(labels)))


def flat_map_values(df: DataFrame, cases: Sequence[tuple[Column, Sequence[Column]]],
                    keep: Sequence[str]) -> DataFrame:
    """Zero or more string values per row: the first matching case's list.

    Returns ``keep`` columns, ``pos`` and ``value``; rows matching no case
    give nothing.
    """
    expr = None
    for cond, values in cases:
        arr = F.array(*[v.cast("string") for v in values])
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return df.select(*keep, F.posexplode(expr).alias("pos", "value"))


def merge_streams(*frames: DataFrame) -> DataFrame:
    """Bag union of same-shaped frames (duplicates kept)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
