"""Spelling variants: words one edit apart, and the common form that each belongs to.

Every word's possible neighbours - a letter deleted or replaced - are probed
against Bloom filters of the vocabulary, one for each word length, which every
task holds. Only words that pass are shuffled, to an exact join with the
vocabulary that removes those found by mistake. Inserted letters need no probes:
they are deletions seen from the longer word, so each pair is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import bloom
from patronage.llm.common import join_measured, saved

SHORTEST = 7
LEAST_COUNT = 2
# A word's form is at least this many times as common.
MORE_COMMON = 10
# Words this long and longer share one Bloom filter.
_LENGTHS = 64
_COUNTED = 300_000
_PROBES = 1 << 21

_LOWER = {upper: upper + 32 for upper in range(65, 91)}
# Letters are below 256. A word's hash is the sum of its letters' values times powers of an odd base.
_LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def vocabulary(df: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all words with ``shortest`` letters or more that occur ``least`` times or more.

    Words are runs of Latin letters, A-Z in lower case. Null texts have none;
    repeated rows count again.
    """
    run = re.compile(f"[A-Za-z\u00C0-\u00FF]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def result() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch["text"]:
                found.update(run.findall(value.as_py().translate(_LOWER)))
                if len(found) > _COUNTED:
                    yield result()
                    found.clear()
        yield result()

    texts = df.where(F.col(text).isNotNull()).select(F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _key(sums: np.ndarray) -> np.ndarray:
    """Keys of the Bloom filters: hashes with their bits mixed, from 0 to 2 ** 63."""
    mixed = sums ^ sums >> np.uint64(32)
    mixed *= _BASE
    return ((mixed ^ mixed >> np.uint64(29)) >> np.uint64(1)).astype(np.int64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time, few enough for their probes: their numbers, and their letters as rows."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for length in np.unique(lengths).tolist():
        numbers, step = np.flatnonzero(lengths == length), max(1, _PROBES // (length * 32))
        for start in range(0, len(numbers), step):
            part = numbers[start:start + step]
            letters = np.frombuffer("".join([words[i] for i in part]).encode("latin-1"), np.uint8)
            yield part, letters.reshape(len(part), length)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(length - 1, _BASE)]).cumprod()


def _word_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, letters in _by_length(batch["word"].to_pylist()):
            length = letters.shape[1]
            keys = _key((_LETTERS[letters] * _powers(length)).sum(axis=1))
            yield pa.record_batch({"shard": np.full(len(keys), min(length, _LENGTHS - 1), np.int32), "key": keys})


def neighbours(letters: np.ndarray, alphabet: np.ndarray, known: bloom.ShardedBloom) -> Iterator[tuple[int, str]]:
    """Row numbers and neighbours of words of one length that may be in ``known``: deletions, and replacements by a later letter."""
    length = letters.shape[1]
    values = _LETTERS[letters] * _powers(length)
    whole = values.sum(axis=1)
    # Letters behind a deleted one move up, which divides their share by the base.
    behind = whole[:, None] - values.cumsum(axis=1)
    shorter = _key(whole[:, None] - values - behind + behind * _INVERSE)
    # Deleting any of several equal letters in a row gives the same word.
    new = np.ones(letters.shape, bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    rows, places = np.nonzero(new)
    passed = known.may_hold(min(length - 1, _LENGTHS - 1), shorter[rows, places])
    for row, place in zip(rows[passed].tolist(), places[passed].tolist()):
        yield row, np.delete(letters[row], place).tobytes().decode("latin-1")
    for letter in alphabet:
        rows, places = np.nonzero(letters < letter)
        changed = whole[rows] - values[rows, places] + _LETTERS[letter] * _powers(length)[places]
        passed = known.may_hold(min(length, _LENGTHS - 1), _key(changed))
        for row, place in zip(rows[passed].tolist(), places[passed].tolist()):
            word = letters[row].copy()
            word[place] = letter
            yield row, word.tobytes().decode("latin-1")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words of ``words`` (word, n; saved) that are one edit apart, both ways round."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.frombuffer("".join(sorted(r["letter"] for r in letters)).encode("latin-1"), np.uint8)
    keys = saved(words.select("word").mapInArrow(_word_keys, "shard int, key bigint"))
    shared = words.sparkSession.sparkContext.broadcast(bloom.build(keys, _LENGTHS))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, counts = batch["word"].to_pylist(), batch["n"].to_pylist()
            for numbers, rows in _by_length(known):
                found = list(neighbours(rows, alphabet, shared.value))
                owners = [numbers[row] for row, _ in found]
                yield pa.record_batch([pa.array([known[i] for i in owners], pa.string()), pa.array([counts[i] for i in owners], pa.int64()),
                                       pa.array([near for _, near in found], pa.string())], names=["word", "n", "near"])

    maybe = words.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")
    pairs = maybe.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ways = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word that has a form; each step doubles how far a word has come."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        further = saved(join_measured(roots, ahead, F.col("root") == F.col("_word")))
        roots = further.select("word", F.coalesce("_root", "root").alias("root"))
        if further.where("_root IS NOT NULL").isEmpty():
            return roots


def spelling_groups(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n): its near words, its form and the root of its group.

    A word's form is its most common near word (of equals, the first in
    alphabetical order) if that is ``MORE_COMMON`` times as common, else null.
    Following forms leads to the root, which is the word itself if it has none.
    Words must differ from each other and consist of Latin letters, as those of
    ``vocabulary`` do; an empty table gives no rows.
    """
    words = saved(words.select("word", "n"))
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    common = -F.col("best.less") >= MORE_COMMON * F.col("n")
    grouped = saved(words.join(nearest, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    roots = _roots(grouped.where("form IS NOT NULL")).select(F.col("word").alias("_word"), "root")
    return join_measured(grouped, roots, F.col("word") == F.col("_word")) \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
