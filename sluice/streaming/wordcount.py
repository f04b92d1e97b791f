"""Running word counts over a line feed, with state kept as table snapshots.

Each micro-batch is counted with the blocked scan (so a very frequent word
is still spread over many tasks), offset by the per-word totals of all
earlier batches, and published under its batch id:

* ``<out>/batch_id=N``    the token rows of batch N with their running counts;
* ``<state>/batch_id=N``  the totals after batch N of the words in it; the
  largest total of a word is its current one. Every ``FOLD_EVERY`` batches the
  totals of all words are written, so that later batches read no older ones.

Both are written to a fresh staging folder and renamed into place only if
batch N has not been published yet.  A batch replayed after a failure
computes the same rows from the same input and the same earlier totals, so
replays change nothing: the output holds every token exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.parsing import java_space_tokens
from sluice.operators.running import running_count
from sluice.streaming.publish import exists, publish_once

FOLD_EVERY = 50
TOTALS_SCHEMA = "word string, total bigint, batch_id bigint"


def earlier_totals(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    """Every word's total before the batch; None if no batch came before."""
    if not exists(spark, state_path):
        return None
    folded = (batch_id - 1) // FOLD_EVERY * FOLD_EVERY
    written = spark.read.schema(TOTALS_SCHEMA).parquet(state_path).where(
        (F.col("batch_id") >= folded) & (F.col("batch_id") < batch_id))
    return written.groupBy("word").agg(F.max("total").alias("total"))


def count_batch(tokens: DataFrame, totals: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Running counts of one batch's tokens, and the totals of its words after it."""
    counted = running_count(tokens, ["word"], ["seq", "pos"], out="n_batch")
    batch_totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("batch_total"))
    if totals is None:
        rows = counted.select("seq", "pos", "word", F.col("n_batch").alias("n"))
        new_totals = batch_totals.select("word", F.col("batch_total").alias("total"))
        return rows, new_totals
    rows = counted.join(totals, "word", "left").select(
        "seq", "pos", "word", (F.col("n_batch") + F.coalesce(F.col("total"), F.lit(0))).alias("n"))
    new_totals = batch_totals.join(totals, "word", "left").select(
        "word", (F.coalesce(F.col("total"), F.lit(0)) + F.col("batch_total")).alias("total"))
    return rows, new_totals


def running_word_count_batches(lines: DataFrame, out_path: str, state_path: str,
                               checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Stream ``seq, value`` lines into running word counts (see module doc).

    Lines must arrive in ``seq`` order across micro-batches.  Read the
    result with ``spark.read.parquet(out_path)``.
    """
    staging = f"{checkpoint}/staging"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final_out = f"{out_path}/batch_id={batch_id}"
        final_state = f"{state_path}/batch_id={batch_id}"
        if exists(spark, final_out) and exists(spark, final_state):
            return
        toks = batch.select("seq", F.posexplode(java_space_tokens("value")).alias("pos", "word"))
        toks = toks.persist()
        try:
            totals = earlier_totals(spark, state_path, batch_id)
            rows, new_totals = count_batch(toks, totals)
            if totals is not None and batch_id % FOLD_EVERY == 0:
                new_totals = new_totals.unionByName(totals).groupBy("word").agg(F.max("total").alias("total"))
            publish_once(rows, final_out, staging)
            publish_once(new_totals, final_state, staging)
        finally:
            toks.unpersist()

    w = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
