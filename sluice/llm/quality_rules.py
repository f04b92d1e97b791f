"""Quality rules whose thresholds follow the corpus.

What is normal differs by language and source: a forum has more symbols than a
newspaper. So the thresholds are not fixed. Quantile sketches of each measure
are built per language and source, and a text fails where it lies far beyond
the upper tail of its own group. A sketch counts values in buckets whose edges
grow by a fixed ratio. Sketches merge by adding their counts, so they give the
same quantiles however the rows are divided, and the thresholds of a language
come at no further pass; the fewer texts a group has, the more they count in its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import bind

#: White space that parts words, all of it replaced by plain spaces.
_SPACES = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Measures and the quantile at which the upper tail of each begins. Symbols tell poor texts
#: from good ones best, repeated words and lines least, as labelled texts show.
TAILS = {"symbol_share": 0.9, "repeat_share": 0.99, "duplicate_share": 0.99, "word_length": 0.95}
#: Keeps a group in which nearly all texts measure the same from failing the least difference.
GUARD = 0.01
#: The edge of the first bucket above zero, and the ratio from one edge to the next.
LEAST, RATIO = 1e-4, 1.01


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space."""
    return F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")


def repeated_window_words(all_words: Column) -> Column:
    """How many words lie in a window of three words that stands in the text more than once.

    Windows are compared by 64-bit hash. Sorting puts equal ones side by side,
    and of the places of the repeated ones each adds the words up to the next.
    """
    def windows(hashes: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("at"))))

    def repeated(found: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(found, lambda w, i: (F.get(found, i + 1)["h"] == w["h"]) | (F.get(found, i - 1)["h"] == w["h"])),
            lambda w: w["at"]))

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    hashes = F.transform(all_words, lambda w: F.xxhash64(w))
    return bind(hashes, lambda h: bind(windows(h), lambda w: bind(repeated(w), covered)))


def duplicate_lines(text: Column) -> Column:
    r"""Lines, parted by ``\n``, that have a word and are equal to an earlier one."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.trim(F.translate(x, _SPACES, " " * len(_SPACES))) != "")
    return bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def text_measures(text: Column) -> Column:
    """A struct of counts of a whole text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.translate(text, _SPACES + " ", "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(w).cast("bigint").alias("n_repeat_words"),
        F.size(F.split(text, "\n", -1)).alias("n_lines")))


def sketches_of(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Counts ``n`` of every measure's values by ``keys``, measure and bucket; bucket 0 holds values up to zero."""
    def bucket(value: Column) -> Column:
        return F.when(value > 0, F.greatest(F.lit(1), 1 + F.ceil(F.log(value / LEAST) / F.log(F.lit(RATIO))))).otherwise(0).cast("int")

    values = F.array(*(F.struct(F.lit(m).alias("measure"), bucket(F.col(m)).alias("bucket")) for m in measures))
    return rows.select(*keys, F.inline(values)).groupBy(*keys, "measure", "bucket").agg(F.count("*").alias("n"))


def tail_limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """For each measure, how many values there are and the limit of its upper tail: as far beyond it as it is from the median."""
    group = Window.partitionBy(*keys, "measure")
    tail = F.element_at(F.create_map(*(F.lit(x) for pair in TAILS.items() for x in pair)), F.col("measure"))
    edge = F.when(F.col("bucket") > 0, LEAST * F.pow(F.lit(RATIO), F.col("bucket") - 1)).otherwise(0.0)
    ranked = sketches.select(*keys, "measure", edge.alias("edge"), tail.alias("tail"), F.sum("n").over(group).alias("rows"),
                             F.sum("n").over(group.orderBy("bucket")).alias("up_to"))
    found = ranked.groupBy(*keys, "measure").agg(
        F.max("rows").alias("rows"), F.min(F.when(F.col("up_to") >= 0.5 * F.col("rows"), F.col("edge"))).alias("middle"),
        F.min(F.when(F.col("up_to") >= F.col("tail") * F.col("rows"), F.col("edge"))).alias("high"))
    return found.select(*keys, "measure", "rows", (2 * F.col("high") - F.col("middle") + GUARD).alias("limit"))


def adaptive_quality(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    source: str = "source", language_rows: int = 100,
) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated windows.
    ``kept``: not so, and every measure within the thresholds of the document's
    language and source. These are a mean of the group's own, weighted by its
    documents that pass the base rule, and its language's, which weigh as much as
    ``language_rows`` documents. Null languages and sources are groups like any other. Repeated
    rows stay repeated.
    """
    measured = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                           text_measures(F.col(text)).alias("counts")).checkpoint()
    shares = measured.select("doc_id", "lang", "source", "counts.*").withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "duplicate_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1))})
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Only texts that pass the base rule say what is normal.
    sketches = sketches_of(shares.filter(~base_failed), ["lang", "source"], list(TAILS)).checkpoint()
    merged = sketches.groupBy("lang", "measure", "bucket").agg(F.sum("n").alias("n"))
    common = tail_limits(merged, ["lang"]).select(
        F.col("lang").alias("own_lang"), F.col("measure").alias("own_measure"), F.col("limit").alias("common"))
    own = tail_limits(sketches, ["lang", "source"]).join(
        common, F.col("lang").eqNullSafe(F.col("own_lang")) & (F.col("measure") == F.col("own_measure")))
    limit = (F.col("rows") * F.col("limit") + language_rows * F.col("common")) / (F.col("rows") + language_rows)
    limits = own.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
        *(F.max(F.when(F.col("measure") == m, limit)).alias(f"most_{m}") for m in TAILS))
    judged = shares.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    within = F.lit(True)
    for m in TAILS:
        within &= F.col(m) <= F.col(f"most_{m}")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & within).alias("kept"))
