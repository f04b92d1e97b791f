"""URL verdicts: written rules where one fits, boosted trees for the rest.

A rule names a host and the beginning of a path, and allows or blocks what lies
below. URLs that no rule covers are judged by gradient-boosted trees that are
trained on those the rules label, from the look of the URL alone.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import lower_ascii

ALLOW, BLOCK = "allow", "block"
#: Cells that host suffixes are hashed to for their statistics.
SUFFIX_CELLS = 4096


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and the beginning of a path, such as ``example.org/shop/``."""

    target: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the URL is on the rule's host or a subdomain of it, below the rule's path."""
        own_host, slash, own_path = self.target.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe a URL's looks; a null URL counts as an empty one."""
    url = F.coalesce(url, F.lit(""))
    host, path = url_host(url), url_path(url)
    length = F.greatest(F.length(url), F.lit(1))

    def count(text: Column, chars: str) -> Column:
        return F.length(text) - F.length(F.translate(text, chars, ""))

    def share(char: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / length

    entropy = F.aggregate(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return {name: value.cast("double") for name, value in {
        "url_length": F.length(url), "host_length": F.length(host), "host_depth": count(host, "."),
        "path_length": F.length(path), "path_depth": count(path, "/"),
        "digit_ratio": count(url, "0123456789") / length, "hyphens": count(host, "-"),
        "parameters": F.when(F.contains(url, F.lit("?")), 1 + count(url, "&")).otherwise(0),
        "entropy": entropy}.items()}


def host_suffix(url: Column) -> Column:
    return F.substring_index(url_host(url), ".", -1)


def suffix_cell(url: Column) -> Column:
    return F.pmod(F.xxhash64(host_suffix(url)), F.lit(SUFFIX_CELLS)).cast("int")


@dataclass
class UrlModel:
    """Trees, and for each cell of host suffixes the share of blocked URLs and how many there were; or one verdict for all."""

    trees: GBTClassificationModel | None
    blocked: list[float]
    seen: list[float]
    otherwise: str = ALLOW


def _assembled(urls: DataFrame, blocked: list[float], seen: list[float]) -> DataFrame:
    """The rows with all features in one vector, ``features``; needs column ``url``."""
    features, cell = lexical_features(F.col("url")), suffix_cell(F.col("url"))
    rows = urls.withColumns(features | {
        name: F.get(F.from_json(F.lit(json.dumps(cells)), "array<double>"), cell)
        for name, cells in (("suffix_blocked", blocked), ("suffix_seen", seen))})
    return VectorAssembler(inputCols=[*features, "suffix_blocked", "suffix_seen"], outputCol="features").transform(rows)


def train_url_model(
    labelled: DataFrame, *, most_rows: int = 50_000, rounds: int = 10, depth: int = 4,
    sure: float = 0.8, seed: int = 5,
) -> UrlModel:
    """Fit the trees on columns ``url`` and ``verdict``.

    The trees block a URL if they give that a probability above ``sure``.

    Suffix statistics cover all labelled rows, in a fixed number of cells that suffixes are hashed to. The trees take about
    ``most_rows`` of them, drawn by hash. If all rows have one verdict, the
    model gives that one; without any row it allows.
    """
    rows = labelled.select("url", (F.col("verdict") == BLOCK).cast("double").alias("label"))
    cells = {r["cell"]: r for r in rows.groupBy(suffix_cell(F.col("url")).alias("cell")).agg(
        F.count("*").alias("n"), F.sum("label").alias("blocked")).collect()}
    n, blocked = (sum(r[c] for r in cells.values()) for c in ("n", "blocked"))
    if blocked in (0, n):
        return UrlModel(None, [], [], BLOCK if blocked else ALLOW)
    shares, seen = [0.5] * SUFFIX_CELLS, [0.0] * SUFFIX_CELLS
    for cell, r in cells.items():
        shares[cell], seen[cell] = (r["blocked"] + 1) / (r["n"] + 2), math.log2(r["n"] + 1)
    drawn = rows.filter(F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1_000_000)) < most_rows * 1_000_000 // n + 1)
    sample = _assembled(drawn, shares, seen).select("features", "label").checkpoint()
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed).setThresholds([1 - sure, sure])
    return UrlModel(trees.fit(sample), shares, seen)


def judge_urls(urls: DataFrame, rules: list[Rule], *, url: str = "url", url_id: str = "page_id") -> DataFrame:
    """One row per URL: its id, host, path, the rule that fits it best, and the verdict.

    Of several rules that fit, the longest wins; ``rule`` is null without one,
    and the verdict then comes from the model. Null URLs and those without
    ``://`` have an empty host and path. Repeated rows stay repeated.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    ordered = sorted(rules, key=lambda r: (-len(r.target), r.target))
    fitting = F.coalesce(F.lit(None).cast("struct<rule:string,by_rule:string>"), *(
        F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.target).alias("rule"), F.lit(r.verdict).alias("by_rule")))
        for r in ordered))
    judged = urls.select(F.col(url_id).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path")).withColumn(
        "fitting", fitting).select("id", "url", "host", "path", "fitting.*")
    model = train_url_model(judged.filter("rule IS NOT NULL").withColumnsRenamed({"by_rule": "verdict"}))
    if model.trees is None:
        found = judged.withColumn("by_model", F.lit(model.otherwise))
    else:
        found = model.trees.transform(_assembled(judged, model.blocked, model.seen)).withColumn(
            "by_model", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))
    return found.select(F.col("id").alias(url_id), "host", "path", "rule", F.coalesce("by_rule", "by_model").alias("verdict"))
