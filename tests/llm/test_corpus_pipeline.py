"""The whole corpus pipeline on small tables, with texts made up for these tests."""
import os
import random
import tempfile

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import ENGLISH, GERMAN, sentence

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

DOCUMENTS = "doc_id long, text string, lang string, source string"
BENCHMARK = "item_id long, text string"


def tables(spark, documents, benchmark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_own_documents_and_keeps_the_clean_ones(spark):
    rng = random.Random(21)
    clean = [(i, sentence(rng, (ENGLISH, GERMAN)[i % 2], 60), ("en", "de")[i % 2], f"site{i % 12}") for i in range(120)]
    question = sentence(rng, ENGLISH, 30)
    others = [(200, "12 34 -- 56", None, "site1"), (201, None, "en", None), (202, clean[4][1], "en", "site2"),
              (203, f"{sentence(rng, ENGLISH, 40)} {question} {sentence(rng, ENGLISH, 40)}", "en", "site3")]
    folder = tables(spark, clean + others, [(1, question), (2, None)])
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()]
    assert len(kept) == len(set(kept))
    assert set(kept) in (set(range(120)), set(range(120)) - {4} | {202})


def test_pipeline_on_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [])).count() == 0


def test_pipeline_on_odd_rows(spark, data_dir):
    known = {r.doc_id for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id").collect()}
    kept = {r.doc_id for r in corpus_pipeline.run(spark, f"{data_dir}/odd").select("doc_id").collect()}
    assert kept and kept <= known
