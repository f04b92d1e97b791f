"""Removal of boilerplate lines that many sites share.

A menu entry, a notice or a slogan stands on page after page of many sites.
What marks it is its spread, the number of distinct sites it is found on. A
page that was copied spreads its lines as well, so a page speaks for one site
only, however many have it. A text that is mostly its own is a page of its own, and so
is one that shares a single line, if most texts with that line do. Of the others, near
copies of one page have to be told from pages with much boilerplate: those whose
first long line begins alike count as one page.

HyperLogLog sketches, which merge across partitions at a bounded size however
often a line occurs, find the lines that may be widespread. Those few are then
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import bind, free_name, small_side

#: log2 of a sketch's registers; estimates are off by about 1.04 / sqrt(registers).
SKETCH_BITS = 10
#: Estimates may be this share below the threshold, over five standard errors, for a line to be counted exactly.
NEAR = 0.2
#: Share of a text's characters in lines that may be widespread, up to which it is a page of its own.
MOSTLY_OWN = 0.4
#: Up to so many lines are sent to every task.
BROADCAST_LINES = 500_000
#: A line is long if it has this share of the longest one's characters.
LONG = 0.7


def text_lines(text: Column) -> Column:
    r"""The lines of a text, split at ``\n``."""
    return F.split(text, "\n", -1)


def bare_line(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\x0b"))


def line_key(line: Column) -> Column:
    """Hash of a line without its outer white space; null for a blank line."""
    bare = bare_line(line)
    return F.when(bare != "", F.xxhash64(bare))


def opening(text: Column) -> Column:
    """Hash of the first words of a text's first long line, which small changes seldom touch."""
    def first_long(bare: Column) -> Column:
        return bind(F.array_max(F.transform(bare, lambda x: F.length(x))), lambda longest: F.get(
            F.filter(bare, lambda x: F.length(x) >= LONG * longest), F.lit(0)))

    first = bind(F.transform(text_lines(text), bare_line), first_long)
    return F.xxhash64(F.substring_index(first, " ", 3))


def widespread_lines(docs: DataFrame, *, text: str = "text", site: str = "source", min_sites: int = 10) -> DataFrame:
    """Hashes (``line``) of the lines found on at least ``min_sites`` distinct sites.

    Copies of a page count for one of their sites. Null sites count for nothing.
    """
    own = F.array_distinct(F.filter(
        F.transform(text_lines(F.col(text)), lambda x: F.struct(line_key(x).alias("line"), F.length(bare_line(x)).alias("chars"))),
        lambda x: x["line"].isNotNull()))
    # The least difference from the text's hash picks a site that varies from text to text.
    texts = docs.filter(F.col(site).isNotNull()).select(
        own.alias("own"), opening(F.col(text)).alias("opening"), F.xxhash64(F.col(site).cast("string")).alias("site")).groupBy(
        "own").agg(F.min("opening").alias("opening"), F.min(F.col("site").bitwiseXOR(F.xxhash64("own"))).alias("pick")).select(
        "own", "opening", F.xxhash64("own").alias("text"), F.col("pick").bitwiseXOR(F.xxhash64("own")).alias("site"),
        F.aggregate("own", F.lit(0).cast("bigint"), lambda n, x: n + x["chars"]).alias("total")).checkpoint()
    seen = texts.select("text", "site", "total", "opening", F.inline("own"))
    candidates = seen.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    ).filter(F.col("sites") >= min_sites * (1 - NEAR)).select("line")
    shared = F.sum("chars").over(Window.partitionBy("text"))
    found = seen.join(candidates, "line").withColumn("shared", shared).select(
        "line", "text", "site", "opening", (F.col("shared") <= MOSTLY_OWN * F.col("total")).alias("own"),
        (F.col("shared") == F.col("chars")).alias("single")).checkpoint()
    usual = found.groupBy("line").agg((F.avg(F.col("single").cast("int")) >= 0.5).alias("mostly_single"))
    page = F.when(F.col("own") | (F.col("single") & F.col("mostly_single")), F.col("text")).otherwise(F.col("opening"))
    # One site for each page of a line, then each site once: a line on millions of pages is so added up in many tasks.
    pages = found.join(small_side(usual, BROADCAST_LINES), "line").withColumn("page", page).groupBy("line", "page").agg(F.min(F.col("site").bitwiseXOR(F.col("page"))).alias("pick"))
    return pages.select("line", F.col("pick").bitwiseXOR(F.col("page")).alias("site")).distinct().groupBy("line").agg(
        F.count("*").alias("sites")).filter(F.col("sites") >= min_sites).select("line")


def remove_widespread_lines(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", site: str = "source",
    min_sites: int = 10,
) -> DataFrame:
    """Documents without the lines that at least ``min_sites`` sites share; all columns stay.

    They go from every document, also from one that has little else. Blank
    lines, null texts and documents without such lines do not change, and no
    row is lost.
    """
    row_id, row_text, hits = (free_name(docs, n) for n in ("row_id", "row_text", "hits"))
    keyed = docs.withColumns({
        row_id: F.coalesce(F.col(doc_id).cast("string"), F.lit("")),
        row_text: F.xxhash64(F.coalesce(F.col(text), F.lit("")))})
    shared = widespread_lines(docs, text=text, site=site, min_sites=min_sites)
    places = keyed.select(row_id, row_text, F.posexplode(F.transform(text_lines(F.col(text)), line_key)).alias("at", "line"))
    found = places.join(shared, "line").groupBy(row_id, row_text).agg(
        F.sort_array(F.collect_set("at")).alias(hits))
    joined = keyed.join(found, [row_id, row_text], "left")
    lines = text_lines(F.col(text))
    # What lies between one shared line and the next stays.
    edges = F.concat(F.array(F.lit(-1)), F.col(hits), F.array(F.size(lines)))
    rest = F.array_join(F.flatten(F.transform(
        F.arrays_zip(F.slice(edges, F.lit(1), F.size(edges) - 1).alias("a"),
                     F.slice(edges, F.lit(2), F.size(edges) - 1).alias("b")),
        lambda e: F.slice(lines, e["a"] + 2, e["b"] - e["a"] - 1))), "\n")
    kept = F.when(F.col(hits).isNull(), F.col(text)).otherwise(rest)
    return joined.withColumn(text, kept).select(docs.columns)
