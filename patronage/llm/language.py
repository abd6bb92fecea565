"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads a window of text forwards, another backwards; together they
label every byte with a language, and a document's probabilities are the mean
over all its bytes. Windows of a fixed length are read side by side, so long
texts cost memory in proportion to the batch only. The network is small and is
trained in numpy by back-propagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import saved, text_function

UNDETERMINED = "und"
# Documents per language, and characters of each, used for training at most.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARACTERS = 1_000
_UNITS = 8
_TRAIN_WINDOW = 32
_WINDOW = 96
_WINDOWS_AT_ONCE = 1_024
_STEPS = 250
_BATCH = 192


def _sigmoid(x: np.ndarray) -> None:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


@dataclass
class Direction:
    """Gated recurrent layer: a column of inputs per byte, and recurrent weights (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray

    def run(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States [time, unit, window] for bytes [time, window]."""
        n = _UNITS
        state = np.zeros((n, data.shape[1]), np.float32)
        states = np.empty((len(data), *state.shape), np.float32)
        for t, octets in enumerate(data):
            x, h = self.inputs.take(octets, axis=1), self.recurrent @ state
            gates = x[:2 * n] + h[:2 * n]
            _sigmoid(gates)
            update, reset = gates[:n], gates[n:]
            candidate = reset * h[2 * n:]
            candidate += x[2 * n:]
            np.tanh(candidate, out=candidate)
            if trace is not None:
                trace.append((state, update, reset, candidate, h[2 * n:]))
            state = np.subtract(state, candidate, out=states[t])
            state *= update
            state += candidate
        return states

    def gradients(self, data: np.ndarray, trace: list, upstream: np.ndarray) -> list[np.ndarray]:
        """Gradients of inputs and recurrent weights, going back through time."""
        back, by_step, recurrent = 0.0, [], np.zeros_like(self.recurrent)
        for (before, update, reset, candidate, h), up in zip(reversed(trace), upstream[::-1]):
            d = up + back
            d_candidate = d * (1 - update) * (1 - candidate ** 2)
            d_update = d * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * h * reset * (1 - reset)
            d_h = np.concatenate([d_update, d_reset, d_candidate * reset])
            by_step.append(np.concatenate([d_update, d_reset, d_candidate]))
            recurrent += d_h @ before.T
            back = d * update + self.recurrent.T @ d_h
        octets, d_x = data[::-1].ravel(), np.concatenate(by_step, axis=1)
        return [np.stack([np.bincount(octets, row, 256) for row in d_x]).astype(np.float32), recurrent]


@dataclass
class LanguageModel:
    """Both directions, the output layer, and the languages it tells apart."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    def byte_probabilities(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities [time, language, window] of every byte."""
        scores = self.output[:, :_UNITS] @ self.forward.run(data)
        scores += (self.output[:, _UNITS:] @ self.backward.run(data[::-1]))[::-1]
        scores += self.bias
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text; empty texts have zeros."""
        sums = np.zeros((len(texts), len(self.languages)))
        rows, owners = [], []

        def read() -> None:
            lengths = np.array([len(r) for r in rows])
            data = np.frombuffer(b"".join(r.ljust(_WINDOW, b" ") for r in rows), np.uint8).reshape(-1, _WINDOW).T
            found = self.byte_probabilities(data)
            found *= (np.arange(_WINDOW)[:, None] < lengths)[:, None]
            np.add.at(sums, owners, found.sum(axis=0).T)
            rows.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for start in range(0, len(text), _WINDOW):
                rows.append(text[start:start + _WINDOW])
                owners.append(i)
                if len(rows) == _WINDOWS_AT_ONCE:
                    read()
        if rows:
            read()
        return sums / np.maximum([[len(t)] for t in texts], 1)


def train(texts: list[bytes], labels: list[str]) -> LanguageModel:
    """Train on windows drawn from ``texts``, every byte labelled with its text's language."""
    random, languages = np.random.default_rng(0), sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    new = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    weights = [new(3 * _UNITS, 256), new(3 * _UNITS, _UNITS), new(3 * _UNITS, 256), new(3 * _UNITS, _UNITS),
               new(len(languages), 2 * _UNITS), np.zeros((len(languages), 1), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    model = LanguageModel(languages, Direction(*weights[:2]), Direction(*weights[2:4]), *weights[4:])
    for step in range(1, _STEPS + 1):
        kinds = random.integers(0, len(languages), _BATCH)
        chosen = [texts[random.choice(by_language[k])] for k in kinds]
        starts = [random.integers(0, max(1, len(t) - _TRAIN_WINDOW + 1)) for t in chosen]
        data = np.frombuffer(b"".join(t[s:s + _TRAIN_WINDOW].ljust(_TRAIN_WINDOW, b" ") for t, s in zip(chosen, starts)),
                             np.uint8).reshape(-1, _TRAIN_WINDOW).T
        ahead_trace, behind_trace = [], []
        ahead = model.forward.run(data, ahead_trace)
        behind = model.backward.run(data[::-1], behind_trace)[::-1]
        both = np.concatenate([ahead, behind], axis=1)
        scores = np.exp(model.output @ both + model.bias)
        error = scores / scores.sum(axis=1, keepdims=True)
        error[:, kinds, np.arange(_BATCH)] -= 1
        error /= data.size
        back = model.output.T @ error
        gradients = [*model.forward.gradients(data, ahead_trace, back[:, :_UNITS]),
                     *model.backward.gradients(data[::-1], behind_trace, back[::-1, _UNITS:]),
                     (error @ both.transpose(0, 2, 1)).sum(axis=0), error.sum(axis=(0, 2))[:, None]]
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Fit on a bounded sample, alike for every language; None if no row has both a text and a language.

    Of each language's different texts, those with the lowest hashes are taken,
    and of a long text a stretch that starts anywhere in it.
    """
    rows = labelled.where(F.col(language).isNotNull() & (F.trim(text) != "")) \
        .select(F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("hash"))
    turn = Window.partitionBy("lang").orderBy("hash")
    chosen = saved(rows.select("lang", "hash").distinct().withColumn("turn", F.row_number().over(turn))
                   .where(F.col("turn") <= SAMPLE_PER_LANGUAGE).drop("turn"))
    start = F.pmod("hash", F.greatest(F.lit(1), F.char_length("text") - (SAMPLE_CHARACTERS - 1))) + 1
    stretch = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARACTERS))
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(stretch).alias("text")).collect()
    if not sample:
        return None
    sample.sort(key=lambda r: (r["lang"], r["text"]))
    return train([r["text"].encode() for r in sample], [r["lang"] for r in sample])


def identify_language(df: DataFrame, model: LanguageModel | None, text: str = "text", to: str = "language") -> DataFrame:
    """``df`` with a struct (lang, score): the likeliest language of the whole ``text`` and its probability.

    Null texts, texts without a letter and a missing model give ``und`` and 0.
    Repeated rows are labelled alike. Other columns are kept; the added column
    replaces one of the same name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        lang, score = [UNDETERMINED] * len(values), np.zeros(len(values))
        known = [i for i, t in enumerate(values) if t and any(map(str.isalpha, t))] if shared.value else []
        if known:
            found = shared.value.probabilities([values[i].encode() for i in known])
            for i, k, p in zip(known, found.argmax(axis=1), found.max(axis=1)):
                lang[i], score[i] = shared.value.languages[k], min(1.0, p)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], names=["lang", "score"])

    return df.withColumn(to, text_function(batch, "lang string, score double")(F.col(text).cast("string")))
