"""Running word counts over many batches, with the totals folded now and then."""
import tempfile

from pyspark.sql import functions as F

from sluice.streaming import wordcount
from tests.conftest import rows


def test_totals_are_folded_and_counts_go_on(spark, monkeypatch):
    monkeypatch.setattr(wordcount, "FOLD_EVERY", 2)
    run = tempfile.mkdtemp(prefix="words-", dir="/tmp")
    for seq, line in enumerate(["a b", "b", "c", "b c", "a"]):
        spark.createDataFrame([(seq, line)], "seq long, value string").coalesce(1).write.mode("append").parquet(f"{run}/feed")
        lines = spark.readStream.schema("seq long, value string").parquet(f"{run}/feed")
        wordcount.running_word_count_batches(lines, f"{run}/out", f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    assert rows(spark.read.parquet(f"{run}/out"), "seq", "word", "n") == [
        (0, "a", 1), (0, "b", 1), (1, "b", 2), (2, "c", 1), (3, "b", 3), (3, "c", 2), (4, "a", 2)]
    totals = spark.read.parquet(f"{run}/totals")
    assert rows(totals.where(F.col("batch_id") == 2), "word", "total") == [("a", 1), ("b", 2), ("c", 1)]
    assert rows(totals.where(F.col("batch_id") == 3), "word", "total") == [("b", 3), ("c", 2)]
