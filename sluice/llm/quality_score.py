"""Text quality from how well a text compresses beside good and beside bad text.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text of either kind compresses better with the dictionary
of its own kind. The difference of the two compressed sizes, divided by their
sum, is turned into a probability by a logistic curve fitted on labelled texts
that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are compressed in blocks of this size, so that the dictionary counts all through a long one.
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 64_000
SLICE_CHARS = 512
LEVEL = 3
#: Slices of each label that a dictionary can be trained from at least.
FEWEST_SLICES = 20


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the curve's slope and offset.

    Without dictionaries every text has the score that the offset stands for.
    """

    good: bytes = b""
    bad: bytes = b""
    slope: float = 0.0
    offset: float = 0.0

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False,
                                                 write_content_size=False, write_dict_id=False))
        return made

    def difference(self, text: str | None) -> float:
        """From -1 to 1: positive if the good dictionary compresses the whole text better."""
        data = (text or "").encode("utf-8", "replace")
        if not self.good or not data:
            return 0.0
        good, bad = (sum(len(c.compress(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES))
                     for c in self.compressors)
        return (bad - good) / (bad + good)

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -30, 30)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}


def _column_of(score: Callable[[list[str | None]], np.ndarray], text: Column) -> Column:
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score(texts.tolist()), dtype="float64")

    return scores(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
    label: str = "quality", rows_per_label: int = 3000, seed: int = 11,
) -> QualityModel:
    """Fit the model on a bounded sample of the documents that ``labels`` calls good (1) or bad (0).

    About ``rows_per_label`` documents of each label are drawn by a hash of
    their id. One half gives a slice of text each to the dictionaries, the other
    is scored whole to fit the curve. With too few documents of either label
    every text gets the share of good ones as its score, or 0.5 without any.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)")
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    share = (good + 1) / (good + bad + 2)
    prior = QualityModel(offset=float(np.log(share / (1 - share))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    bound = F.when(F.col("label") == 1, rows_per_label * 1_000_000 // max(good, 1) + 1).otherwise(
        rows_per_label * 1_000_000 // max(bad, 1) + 1)
    chosen = known.filter(draw < bound).dropDuplicates(["doc_id"]).withColumn(
        "fits_curve", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    # The sample's bound makes the small side safe to send to every task.
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter(
        "length(text) > 0").join(F.broadcast(chosen), "doc_id")
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - SLICE_CHARS + 1))
    slices = sample.filter("NOT fits_curve").select(
        "label", F.substring("text", start, F.lit(SLICE_CHARS)).alias("slice")).toPandas()
    by_label = [sorted(t.encode("utf-8", "replace") for t in slices["slice"][slices["label"] == k]) for k in (1, 0)]
    if min(map(len, by_label)) < FEWEST_SLICES:
        return prior
    try:
        data = [zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, s)) // 4), s).as_bytes()
                for s in by_label]
    except zstandard.ZstdError:  # the texts have too little in common for a dictionary
        return prior
    model = QualityModel(*data)
    seen = sample.filter("fits_curve").select(
        "label", _column_of(lambda texts: [model.difference(t) for t in texts], F.col("text")).alias("x")).toPandas()
    if seen["label"].nunique() < 2:
        return prior
    model.slope, model.offset = fit_logistic(seen["x"].to_numpy(), seen["label"].to_numpy(float))
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve through the labels, both labels weighing the same."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    scale = x.std() or 1.0
    inputs, fitted = np.stack([x / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):  # Newton's method, with a little damping for labels that a point parts
        p = 1 / (1 + np.exp(-np.clip(fitted @ inputs, -30, 30)))
        slope = inputs @ (weight * (y - p)) - 1e-4 * fitted
        bend = (inputs * (weight * p * (1 - p))) @ inputs.T + 1e-4 * np.eye(2)
        fitted = fitted + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(fitted[0] / scale), float(fitted[1])


def quality_of(model: QualityModel, text: Column) -> Column:
    """Probability, 0 to 1, that each whole text is good. Null and empty texts have no difference."""
    return _column_of(lambda texts: model.probability(np.array([model.difference(t) for t in texts])), text)
