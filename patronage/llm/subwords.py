"""Quality classifier over learned word and character n-gram vectors.

Every word and every run of three to five characters inside a word, its edges
included, hashes to one of a fixed number of vectors; repeats of the word before
share one. A document is the mean of
its vectors over the whole text, and a softmax layer turns it into
probabilities. Vectors and layer are trained together in numpy by stochastic
gradient descent on a bounded sample. For scoring, the layer is applied to the
vectors once, so each text only averages numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import text_function

# Labelled documents used for training at most.
SAMPLE_SIZE = 3_000
_BUCKET_BITS = 15
_FACTORS = 8
_GRAMS = (3, 4, 5)
_EPOCHS = 12
_RATE = 1.0
_PIECE = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE_OR_END = re.compile(r"\s|\Z")


def _buckets(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes ^ hashes >> np.uint64(31)
    return (mixed * _MIX >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)


def terms(text: str) -> Iterator[np.ndarray]:
    """Vector numbers of a text's words and character n-grams, repeats included, for a stretch of whole words at a time."""
    start = 0
    while start < len(text):
        end = _SPACE_OR_END.search(text, min(start + _PIECE, len(text))).end()
        letters = np.frombuffer(f" {text[start:end]} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        space = (letters == 32) | (letters >= 9) & (letters <= 13)
        letters[space] = 32
        for n in _GRAMS:
            grams, inside = np.full(len(letters) - n + 1, np.uint64(n)), np.ones(len(letters) - n + 1, bool)
            for i in range(n):
                grams = grams * _MIX + letters[i:len(letters) - n + 1 + i]
                if 0 < i < n - 1:
                    inside &= ~space[i:len(letters) - n + 1 + i]
            yield _buckets(grams[inside])
        edges = np.flatnonzero(np.diff(space))
        if len(edges):
            firsts, lengths = edges[::2] + 1, edges[1::2] - edges[::2]
            places = np.arange(len(letters)) - np.repeat(np.append(0, firsts), np.diff(np.concatenate([[0], firsts, [len(letters)]])))
            values = np.where(space, np.uint64(0), letters) * np.full(places.max() + 1, _MIX).cumprod()[places]
            words = np.add.reduceat(values, firsts) + lengths.astype(np.uint64)
            # A word that repeats the one before it counts as a word of its own, whichever it is.
            words[1:][words[1:] == words[:-1]] = 0
            yield _buckets(words)
        start = end


@dataclass
class QualityModel:
    """Per vector its share in each class's score, and the classes' own scores."""

    shares: np.ndarray
    bias: np.ndarray

    def probability(self, text: str | None) -> float:
        """Probability of the second class; texts without a word have that of the bias alone."""
        total, count = np.zeros(len(self.bias)), 0
        for found in terms(text or ""):
            total += self.shares[found].sum(axis=0)
            count += len(found)
        scores = np.exp(np.clip(total / max(count, 1) + self.bias, -30, 30))
        return float(scores[1] / scores.sum())


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int = 2) -> QualityModel:
    """Train on documents, each given as its vectors' numbers and how often each occurs."""
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / _FACTORS, 1 / _FACTORS, (1 << _BUCKET_BITS, _FACTORS))
    layer, bias = np.zeros((_FACTORS, classes)), np.zeros(classes)
    steps, total = 0, _EPOCHS * len(rows)
    for _ in range(_EPOCHS):
        for i in random.permutation(len(rows)):
            numbers, counts = rows[i]
            rate = _RATE * (1 - steps / total)
            steps += 1
            weights = counts / max(counts.sum(), 1)
            mean = weights @ vectors[numbers]
            scores = np.exp(np.clip(mean @ layer + bias, -30, 30))
            error = scores / scores.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            # The step is scaled so that long and short texts move their means equally far.
            vectors[numbers] -= rate * np.outer(weights / max(weights @ weights, 1e-9), back)
    return QualityModel(vectors @ layer, bias)


def _counted(texts: pa.Array) -> pa.Array:
    numbers, counts = [], []
    for text in texts:
        found = np.bincount(np.concatenate([np.zeros(0, np.int32), *terms(text.as_py())]), minlength=1)
        numbers.append(np.flatnonzero(found).astype(np.int32))
        counts.append(found[numbers[-1]].astype(np.int32))
    return pa.StructArray.from_arrays([pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], names=["numbers", "counts"])


def fit(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on labelled documents, which the caller has limited to ``SAMPLE_SIZE`` or so.

    Rows with a null label or text are left out. Without an example of both
    labels, every text gets the same score: near that label, or 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()) \
        .select((F.col(label) > 0).cast("int").alias("label"), text_function(_counted, "numbers array<int>, counts array<int>")(text).alias("terms"))
    data = rows.select("label", "terms.*").toArrow()
    pairs = [(n.values.to_numpy(), c.values.to_numpy()) for n, c in zip(data["numbers"], data["counts"])]
    return train(pairs, data["label"].to_numpy())


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """``df`` with the probability that ``text`` is of good quality; null and blank texts are scored by the model's bias.

    Repeated rows score alike. Other columns are kept; the added column
    replaces one of the same name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.probability(t.as_py()) for t in texts), pa.float64())

    return df.withColumn(to, text_function(batch, "double")(F.col(text).cast("string")))
