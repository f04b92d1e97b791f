"""How the wording of each source differs from that of the other sources of its language.

Copies would be read again and again, so identical texts of a language are
collapsed first: each distinct text is split into terms once, and its counts are
added to every source that holds it, as often as it does.

Two sources are compared over all terms of their language, most of which at
least one of them lacks. Terms that neither has all add the same, so only those
that one of the two has are evaluated.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to so many (language, source) groups are sent to every task; the result has a row for each two of a language.
BROADCAST_GROUPS = 100_000
#: Shares of a source's terms are whole numbers of this part of one.
SCALE = 1_000_000_000
#: (source, term) pairs whose counts a task holds before it passes them on.
HELD_TERMS = 500_000
#: Cells of the table of terms and sources that are evaluated at once.
CELLS = 1 << 20

#: Letters of ASCII and all bytes of other characters.
_TERMS = re.compile(rb"[A-Za-z\x80-\xff]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("docs", pa.int64())])


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language, with the number of times each source has it (``sites``).

    Copies are counted by digest, so only one copy for each task is ever moved.
    """
    keyed = docs.withColumn("digest", F.md5("text"))
    sites = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "n")).alias("sites"))
    return keyed.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(sites, ["lang", "digest"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts (``n``) and documents (``docs``) of every term and source, added up within a task."""
    held = defaultdict(lambda: (Counter(), Counter()))

    def result() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            terms = pa.array([t.decode("utf-8", "replace") for t in n], pa.string())
            yield pa.record_batch([
                pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), terms,
                pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())], schema=_COUNTS)
        held.clear()

    for batch in batches:
        for lang, text, sites in zip(*(batch.column(c) for c in ("lang", "text", "sites"))):
            terms = Counter(_TERMS.findall(text.as_py().encode("utf-8", "replace").translate(_LOWER)))
            for site in sites.as_py():
                copies = site["n"]
                n, docs = held[lang.as_py(), site["source"]]
                for term, k in terms.items():
                    n[term] += k * copies
                    docs[term] += copies
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from result()
    yield from result()


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_sums(shares: np.ndarray, has: np.ndarray, without: np.ndarray) -> np.ndarray:
    """For each pair of columns, the sum of the differences over all rows.

    ``without`` is each column's share where ``has`` is unset. Rows that both
    columns lack are counted and not evaluated.
    """
    size = shares.shape[1]
    one, both = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
    for i in range(size):
        rows = has[:, i]
        found = difference(shares[rows, i, None], shares[rows])
        one[i], both[i] = found.sum(0), np.where(has[rows], found, 0).sum(0)
    n, shared = has.sum(0), has.T.astype(np.int64) @ has.astype(np.int64)
    neither = len(has) - (n[:, None] + n - shared)
    return one + one.T - both + neither * difference(without[:, None], without)


def _pair_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over a task's terms of the differences between each two sources."""
    sums = {}
    for batch in batches:
        for lang, terms in batch.groupby("lang"):
            groups = terms["groups"].iloc[0]
            column = {g["source"]: i for i, g in enumerate(groups)}
            without = np.array([g["without"] for g in groups], np.int64)
            total = sums.setdefault(lang, (list(column), np.zeros((len(groups), len(groups)), np.int64)))[1]
            step = max(1, CELLS // len(groups))
            for start in range(0, len(terms), step):
                sites = terms["sites"].iloc[start:start + step]
                row = np.repeat(np.arange(len(sites)), [len(s) for s in sites])
                at = [column[x["source"]] for s in sites for x in s]
                shares, has = np.tile(without, (len(sites), 1)), np.zeros((len(sites), len(groups)), bool)
                shares[row, at], has[row, at] = [x["p"] for s in sites for x in s], True
                total += pair_sums(shares, has, without)
    for lang, (sources, total) in sums.items():
        yield pd.DataFrame({"lang": lang, "source": np.repeat(sources, len(sources)),
                            "item": sources * len(sources), "value": total.ravel()})


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, as a whole number above zero."""
    above = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)"))


def source_divergence(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source",
    min_docs: int = 10, top: int = 10,
) -> DataFrame:
    """How far each (lang, source) group is from the others, and by which terms it stands out.

    Terms are runs of letters and other characters beyond ASCII, without regard
    to the case of A-Z; those found in at least ``min_docs`` documents of their
    language count. Returns lang, source, part, item, value and rank. In part
    ``pair`` the items are the language's other sources, by their distance. In
    part ``term`` they are the ``top`` terms that the source uses more than its
    language does. Equal values rank by item. Nulls in any of the three columns
    count as empty strings.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts = distinct_texts(plain).mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    # One exchange serves both aggregates: each task sends a term once for each source.
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sites")
    ).filter(F.col("docs") >= min_docs).drop("docs").checkpoint()

    found = terms.select("lang", F.inline("sites")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = plain.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0, ["total"]).checkpoint()
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    # One row for each language; its list is as long as the language has sources.
    known = groups.join(langs, "lang").groupBy("lang", "terms", "lang_total").agg(F.collect_list(F.struct(
        "source", "total", share(F.lit(0), F.col("total"), F.col("terms")).alias("without"))).alias("groups"))
    totals = F.map_from_arrays(F.col("groups.source"), F.col("groups.total"))
    known = known.withColumn("totals", totals)
    shares = terms.join(F.broadcast(known) if groups.count() <= BROADCAST_GROUPS else known, "lang").select(
        "lang", "term", "groups", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.transform("sites", lambda x: F.struct(
            x["source"].alias("source"), share(x["n"], F.col("totals")[x["source"]], F.col("terms")).alias("p"))).alias("sites"))

    sums = shares.select("lang", "groups", "sites").mapInPandas(
        _pair_parts, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter(
        "source != item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    own = shares.select("lang", F.col("term").alias("item"), "q", F.inline("sites")).filter("p > q").selectExpr(
        "lang", "source", "item", "(p - q) * (p - q) div (p + q) AS value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for name, part in (("pair", pairs), ("term", own))]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= top))


#: The same result for table ``documents``, with the standard settings.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS d, coalesce(text, '') AS text, coalesce(lang, '') AS lang,
                  coalesce(source, '') AS source FROM documents),
w AS (SELECT d, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY 1, 2 HAVING count(DISTINCT d) >= 10),
v AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY 1),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT g.lang, g.source, k.term, k.n AS lang_n, count(w.term) AS n
      FROM g JOIN kept k USING (lang) LEFT JOIN w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
      GROUP BY 1, 2, 3, 4),
p AS (SELECT c.*, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p,
             1 + (1000000000::HUGEINT * (lang_n + 2)) // (total + 2 * v) AS q FROM c JOIN v USING (lang)),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
          FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY 1, 2, 3),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
