"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's words and their beginnings, hashed to 64 bits. Beside a
weight, each term has a small vector; the product of two terms' vectors is the
weight of meeting them together, so an insult next to a group's name can count
for more than the two apart, which a sum of single weights cannot express.

``fit`` counts terms over a bounded sample of labelled documents with Spark and
keeps the most frequent ones, whatever their labels: two words that mean nothing
apart may mean much together. The model is at most 65,536 terms and is broadcast.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import REMEMBERED_WORDS, saved, text_function

# Labelled documents used for training, and terms kept, at most.
SAMPLE_SIZE = 6_000
MOST_TERMS = 65_536
_FACTORS = 4
_EPOCHS = 15
_BATCH = 64
_SHRINK_WEIGHTS = 0.03
_SHRINK_VECTORS = 0.1
# Squared gradients that every term starts with: the more, the less a few documents can move it.
_SLOW_WEIGHTS = 30.0
_SLOW_VECTORS = 10.0
# One in so many sampled documents is kept from training, to set the scale of the scores.
_KEPT_BACK = 5
_LEAST_KEPT_BACK = 20
_PREFIX = 5
_WORD = re.compile(r"[^\W_]+")


def terms(chunk: str) -> list[int]:
    """Hashed terms of a run without white space: its words and the beginnings of longer ones."""
    words = _WORD.findall(chunk.lower())
    return [xxhash.xxh64_intdigest(t) - (1 << 63) for w in words for t in (w, "^" + w[:_PREFIX])[:1 + (len(w) > _PREFIX)]]


class _Known(dict):
    """Run of text -> numbers of the model's terms in it."""

    def __init__(self, numbers: dict[int, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        found = tuple(n for t in terms(chunk) if (n := self.numbers.get(t)) is not None)
        if len(self) < REMEMBERED_WORDS:
            self[chunk] = found
        return found


@dataclass
class FactorizationMachine:
    """Bias, a weight and a vector per term, and the terms' numbers."""

    numbers: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.known = _Known(self.numbers)

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "known"}

    def __setstate__(self, state):
        vars(self).update(state)
        self.known = _Known(self.numbers)

    def margin(self, found: list[int]) -> float:
        """Log-odds for a set of term numbers."""
        if not found:
            return self.bias
        vectors = self.vectors[found]
        total = vectors.sum(axis=0)
        return self.bias + self.weights[found].sum() + 0.5 * float(total @ total - (vectors * vectors).sum())

    def score(self, text: str | None) -> float:
        """Probability that the whole text is toxic."""
        found = set().union(*filter(None, map(self.known.__getitem__, text.split()))) if text else set()
        return float(1 / (1 + np.exp(-np.clip(self.margin(sorted(found)), -30, 30))))


def train(rows: list[list[int]], labels: np.ndarray, n_terms: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors by adaptive gradient steps on the logistic loss."""
    random = np.random.default_rng(0)
    # A last, constant term carries the bias; its vector stays zero.
    weights, vectors = np.zeros(n_terms + 1), random.normal(0, 0.01, (n_terms + 1, _FACTORS))
    vectors[-1] = 0
    # Terms that tell the labels apart by themselves start with their log-odds, all others at zero.
    toxic, clean = labels.sum(), (1 - labels).sum()
    held = [np.bincount([t for r, label in zip(rows, labels) if label == kind for t in r], minlength=n_terms) for kind in (1, 0)]
    rates = [(h + 0.5) / (n + 1) for h, n in zip(held, (toxic, clean))]
    mean = (held[0] + held[1] + 0.5) / (len(labels) + 1)
    apart = np.abs(rates[0] - rates[1]) / np.sqrt(mean * (1 - mean) * (1 / max(toxic, 1) + 1 / max(clean, 1)))
    weights[:-1] = np.where(apart > 4, np.log(rates[0] / rates[1]), 0)
    seen_w, seen_v = np.full(n_terms + 1, _SLOW_WEIGHTS), np.full((n_terms + 1, _FACTORS), _SLOW_VECTORS)
    rows = [np.array([*r, n_terms]) for r in rows]
    for _ in range(_EPOCHS):
        order = random.permutation(len(rows))
        for i in range(0, len(order), _BATCH):
            part = order[i:i + _BATCH]
            ids = np.concatenate([rows[j] for j in part])
            lengths = np.array([len(rows[j]) for j in part])
            starts = np.concatenate([[0], lengths.cumsum()[:-1]])
            v = vectors[ids]
            total = np.add.reduceat(v, starts)
            margin = np.add.reduceat(weights[ids], starts) + 0.5 * (
                (total ** 2).sum(1) - np.add.reduceat((v ** 2).sum(1), starts))
            error = np.repeat(1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part], lengths)
            grad_w, grad_v = np.zeros_like(weights), np.zeros_like(vectors)
            np.add.at(grad_w, ids, error)
            np.add.at(grad_v, ids, error[:, None] * (np.repeat(total, lengths, axis=0) - v))
            touched = np.unique(ids)
            grad_v[touched] += _SHRINK_VECTORS * vectors[touched]
            grad_v[-1] = 0
            seen_w += grad_w ** 2
            seen_v += grad_v ** 2
            weights -= 0.1 * grad_w / np.sqrt(seen_w)
            # Terms that say nothing lose their weight again: chance gives them little, and no more than this.
            slack = 0.1 * _SHRINK_WEIGHTS / np.sqrt(seen_w[touched])
            slack[touched == n_terms] = 0
            weights[touched] = np.sign(weights[touched]) * np.maximum(np.abs(weights[touched]) - slack, 0)
            vectors -= 0.02 * grad_v / np.sqrt(seen_v)
    return float(weights[-1]), weights[:-1], vectors[:-1]


def calibrated(model: FactorizationMachine, rows: list[list[int]], labels: np.ndarray) -> FactorizationMachine:
    """The model with its log-odds scaled and moved to fit documents that it was not trained on.

    Without ``_LEAST_KEPT_BACK`` such documents of each label it stays as it is.
    """
    positive = int(labels.sum())
    if min(positive, len(labels) - positive) < _LEAST_KEPT_BACK:
        return model
    margins = np.column_stack([[model.margin(r) for r in rows], np.ones(len(rows))])
    # Slightly less than certain targets keep the scale finite where the labels are told apart without a mistake.
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    line = np.array([1.0, 0.0])
    for _ in range(100):
        found = 1 / (1 + np.exp(-np.clip(margins @ line, -30, 30)))
        bend = margins.T @ (margins * (found * (1 - found))[:, None]) + 1e-3 * np.eye(2)
        move = np.linalg.solve(bend, margins.T @ (found - target))
        line -= move * min(1, 1 / max(np.abs(move).max(), 1e-9))
    scale = max(line[0], 1e-3)
    return FactorizationMachine(model.numbers, scale * model.bias + line[1], scale * model.weights, np.sqrt(scale) * model.vectors)


def sample_labels(labels: DataFrame, id_column: str = "doc_id", label: str = "toxic") -> DataFrame:
    """At most about ``SAMPLE_SIZE`` rows of ``labels``, half of each label, chosen by the hash of their id.

    Choosing before texts are joined keeps the documents where they are.
    """
    known = labels.where(F.col(label).isNotNull()).withColumn("_toxic", F.col(label) > 0)
    sizes = dict(known.groupBy("_toxic").count().collect())
    share = F.when(F.col("_toxic"), SAMPLE_SIZE / 2 / max(sizes.get(True, 1), 1)).otherwise(SAMPLE_SIZE / 2 / max(sizes.get(False, 1), 1))
    return saved(known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20)).drop("_toxic"))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> FactorizationMachine:
    """Fit on labelled documents: all of them, or at most about ``SAMPLE_SIZE``, half of each label, chosen by hash.

    Rows with a null label or text are left out. With no example of one label,
    every text gets the same score: near 0, or 0.5 without any example.
    """

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array((sorted({t for c in text.as_py().split() for t in terms(c)}) for text in texts), pa.list_(pa.int64()))

    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(text).alias("text"), (F.col(label) > 0).cast("int").alias("label"))
    sizes = dict(rows.groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, SAMPLE_SIZE / 2 / max(sizes.get(1, 1), 1)).otherwise(SAMPLE_SIZE / 2 / max(sizes.get(0, 1), 1))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    sample = saved(chosen.select("label", text_function(batch, "array<bigint>")("text").alias("terms")))
    kept = sample.select(F.explode("terms").alias("term")).groupBy("term").count().where("count >= 3") \
        .orderBy(F.desc("count"), "term").limit(MOST_TERMS)
    numbers = {r["term"]: i for i, r in enumerate(kept.select("term").collect())}
    shared = sample.sparkSession.sparkContext.broadcast(numbers)

    def known(found: pa.Array) -> pa.Array:
        return pa.array(([n for t in row.as_py() if (n := shared.value.get(t)) is not None] for row in found), pa.list_(pa.int32()))

    data = sample.select("label", text_function(known, "array<int>")("terms").alias("found")).collect()
    if not data:
        return FactorizationMachine({}, 0.0, np.zeros(0), np.zeros((0, _FACTORS)))
    data.sort(key=lambda r: (r["label"], r["found"]))
    kept_back = data[::_KEPT_BACK] if len(data) >= 2 * _KEPT_BACK * _LEAST_KEPT_BACK else []
    trained = [r for i, r in enumerate(data) if i % _KEPT_BACK] if kept_back else data
    rows, labels = ([r["found"] for r in trained], np.array([r["label"] for r in trained], float))
    model = FactorizationMachine(numbers, *train(rows, labels, len(numbers)))
    return calibrated(model, [r["found"] for r in kept_back], np.array([r["label"] for r in kept_back], float))


def score_toxicity(df: DataFrame, model: FactorizationMachine, text: str = "text", to: str = "score") -> DataFrame:
    """``df`` with the probability that ``text`` is toxic; null and empty texts get that of a text without known terms.

    Repeated rows score alike. Other columns are kept; the added column
    replaces one of the same name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        score = shared.value.score
        return pa.array((score(t.as_py()) for t in texts), pa.float64())

    return df.withColumn(to, text_function(batch, "double")(F.col(text).cast("string")))
