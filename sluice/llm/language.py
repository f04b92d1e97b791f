"""Language identification with a small convolutional network over bytes.

The network reads windows of a fixed number of bytes. Filters of several
widths slide over the bytes, the strongest response of each filter in the
window is kept, and a softmax layer turns those into language probabilities.
It is trained here, in numpy, on labelled text. A text of any length is cut
into windows that overlap by the widest filter, and its windows vote by the
length of text they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import slices_of

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows that one pass of the network takes; keeps its arrays in the processor's cache.
PASS_WINDOWS = 64
#: Characters of text whose windows are built at once.
PASS_CHARS = 1_000_000

_LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteConvNet:
    """Weights: a (width, 256, filters) table per filter width, then one dense layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(languages, tables, np.zeros(n, np.float32),
                   rng.normal(0, 0.1, (n, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per filter width, the response at every position: (windows, positions, filters)."""
        found = []
        for table in self.filters:
            places = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :places], axis=0)
            for step in range(1, len(table)):
                total += table[step].take(windows[:, step:step + places], axis=0)
            found.append(total)
        return found

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return softmax(np.maximum(pooled + self.bias, 0) @ self.dense + self.offset)

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.dense, self.offset]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the cross-entropy, in the order of ``parameters``."""
        responses = self.responses(windows)
        peaks = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
        active = np.maximum(pooled + self.bias, 0)
        error = softmax(active @ self.dense + self.offset)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.dense.T) * (active > 0)
        rows, kinds = np.arange(len(windows))[:, None], np.arange(FILTERS)
        tables = []
        for i, peak in enumerate(peaks):  # only a filter's strongest position learns
            grad = np.zeros_like(self.filters[i])
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            for step in range(len(grad)):
                np.add.at(grad[step], (windows[rows, peak + step], kinds), own)
            tables.append(grad)
        return [*tables, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, the text each belongs to, and the bytes of text in it."""
    stride = WINDOW_BYTES - max(WIDTHS) + 1
    blocks, owners, sizes = [], [], []
    for i, text in enumerate(texts):
        data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
        n = max(1, -(-(len(data) - WINDOW_BYTES) // stride) + 1)
        padded = np.zeros((n - 1) * stride + WINDOW_BYTES, np.uint8)
        padded[:len(data)] = data
        blocks.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[::stride])
        owners.append(np.full(n, i))
        sizes.append(np.clip(len(data) - stride * np.arange(n), 1, WINDOW_BYTES))
    return np.concatenate(blocks), np.concatenate(owners), np.concatenate(sizes)


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", *,
    rows_per_language: int = 1500, epochs: int = 6, seed: int = 7,
) -> ByteConvNet:
    """Fit the network on a bounded sample of the rows whose text and language are known.

    At most ``rows_per_language`` texts of each language are drawn by hash, however
    often they are repeated, and of each one slice at a place that the hash chooses. Languages are the
    distinct non-null labels; with none, the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        "lang IS NOT NULL AND length(text) > 0")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    model = ByteConvNet.untrained(languages, seed)
    if len(languages) < 2:
        return model
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(1_000_000, 1_500_000 * rows_per_language // counts[k] + 1))])
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - WINDOW_BYTES // 2))
    slices = rows.filter(draw < share[F.col("lang")]).select(
        F.substring("text", start, F.lit(WINDOW_BYTES)).alias("text"), "lang", draw.alias("draw")).distinct()
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = slices.withColumn("place", first).filter(F.col("place") <= rows_per_language).select("text", "lang").toPandas()
    sample = sample.sort_values(["lang", "text"])
    rng = np.random.default_rng(seed)
    labels = sample["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    texts = sample["text"].tolist()
    short = [t[:rng.integers(8, WINDOW_BYTES)] for t in texts]  # brief texts are padded ones
    windows, owners, _ = text_windows(texts + short)
    labels = np.concatenate([labels, labels])[owners]
    means = [np.zeros_like(p) for p in model.parameters()]
    squares = [np.zeros_like(p) for p in model.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), PASS_WINDOWS):
            step += 1
            picked = order[i:i + PASS_WINDOWS]
            grads = model.gradients(windows[picked], labels[picked])
            for p, g, m, s in zip(model.parameters(), grads, means, squares):  # Adam
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def classify(model: ByteConvNet, texts: list[str | None]) -> pd.DataFrame:
    """Language and probability of each whole text."""
    langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if model.languages and t and _LETTER.search(t)]
    for run in slices_of([len(texts[i]) for i in known], PASS_CHARS):
        own = known[run]
        windows, owners, sizes = text_windows([texts[i] for i in own])
        votes = np.zeros((len(own), len(model.languages)))
        for i in range(0, len(windows), PASS_WINDOWS):
            part = slice(i, i + PASS_WINDOWS)
            np.add.at(votes, owners[part], model.probabilities(windows[part]) * sizes[part, None])
        votes /= votes.sum(axis=1, keepdims=True)
        for i, best, score in zip(own, votes.argmax(axis=1), votes.max(axis=1)):
            langs[i], scores[i] = model.languages[best], score
    return pd.DataFrame({"lang": langs, "score": np.clip(scores, 0, 1)})


def language_of(model: ByteConvNet) -> Callable[[Column], Column]:
    """A column function: text to a struct of ``lang`` and ``score`` (0 to 1).

    The language is ``und``, with score 0, where the text is null or has no
    letter, or where the model was trained on no labelled text.
    """
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield classify(model, texts.tolist())

    return F.pandas_udf(apply, "lang string, score double")


def keep_identified(docs: DataFrame, model: ByteConvNet, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows whose text is in a language the model can name; all columns stay.

    Texts without a letter go, and those, such as dumps of digits and letters,
    to which the model gives no language with a probability of ``min_score`` or
    more. A model that knows no language can reject none: every text with a
    letter stays.
    """
    if not model.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    return docs.filter(language_of(model)(F.col(text))["score"] >= min_score)
