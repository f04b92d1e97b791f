"""The corpus pipeline: from raw documents to token ids, one stage after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import pipeline

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Each stage takes the session, the documents its predecessor kept and the folder of tables.
STAGES: list[tuple[str, Stage]] = [
    ("language", pipeline.keep_known_languages),
    ("lines", pipeline.remove_boilerplate_lines),
    ("near_duplicates", pipeline.remove_near_duplicates),
    ("benchmark", pipeline.remove_benchmark_leaks),
    ("tokens", pipeline.encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again."""
    return pipeline.run_stages(spark, tables_dir, STAGES)
