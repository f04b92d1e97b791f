"""Stages of the corpus pipeline, and running them with a stored table between.

A stage takes (spark, docs, tables_dir) and returns a table. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, language, lines, sentencepieces, simhash
from sluice.llm.columns import fold_of
from sluice.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents for which no language reaches half of the probability."""
    model = language.train_language_model(docs.filter(fold_of(F.col("doc_id"), 5) != 0))
    return language.keep_identified(docs, model)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out the lines that ten or more sources share."""
    return lines.remove_widespread_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontaminate.drop_leaking(docs, items)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left, with the byte span of each token."""
    return sentencepieces.encode_documents(docs, sentencepieces.default_model())


def run_stages(spark: SparkSession, tables_dir: str, stages: list) -> DataFrame:
    """Run the stages in order. Each result is written to the shared checkpoint folder.

    A stage that fails or is repeated then starts from its predecessor's table
    and not from the raw documents.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(stages):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

