"""Corpus jobs: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    decontaminate, divergence, fill_middle, jaccard, language, licenses, lines, packing, quality_rules,
    quality_score, sentencepieces, simhash, urls)
from sluice.llm.columns import fold_of


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a network trained on four fifths of them."""
    docs = documents(spark, tables_dir)
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = language.train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.language_of(model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return lines.remove_widespread_lines(documents(spark, tables_dir))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicate_groups(documents(spark, tables_dir), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return decontaminate.benchmark_leaks(
        documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids of every document, with digests of the ids and the decoded text."""
    return sentencepieces.round_trip_digests(documents(spark, tables_dir), sentencepieces.default_model())


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and labels of every document."""
    return documents(spark, tables_dir).select(
        "doc_id", licenses.license_notices(F.col("text")).alias("found")).select("doc_id", "found.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it passes the rules of its language and source."""
    return quality_rules.adaptive_quality(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, from a model trained on two thirds of the labels."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = quality_score.train_quality_model(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score.quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


#: Verdicts on whole hosts and parts of them.
URL_RULES = [
    urls.Rule("org/", urls.ALLOW),
    urls.Rule("example.org/es/", urls.BLOCK),
    urls.Rule("example.org/en/1", urls.BLOCK),
    urls.Rule("com/fr/", urls.ALLOW),
    urls.Rule("com/de/", urls.BLOCK),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return urls.judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids, packed into sequences of 2,048."""
    return packing.pack_documents(documents(spark, tables_dir), packing.default_ranks())


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among those that share nine tenths of their word triples."""
    return jaccard.overlap_groups(documents(spark, tables_dir), shingle_words=3, percent=90)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are from one another, and the terms that set each apart."""
    return divergence.source_divergence(documents(spark, tables_dir))


def middle_last_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of the output and of the text restored from it."""
    cut = fill_middle.fill_in_middle(documents(spark, tables_dir))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))
