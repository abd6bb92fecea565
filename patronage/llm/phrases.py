"""Phrases whose words occur together more often than apart, for every language.

Frequent phrases are mined as SON does: documents are dealt into a few shards,
each shard is mined completely at a support lowered in proportion, and the
phrases that are frequent in some shard are then counted over all documents. A
phrase with ``support`` occurrences has its share of them in at least one shard,
so none is missed.

The first pass sees phrases as hashes only: phrases that share one are counted
together, which can add a candidate but never lose one. The second pass counts
the texts of all candidates; a Bloom filter, whose size is bounded, keeps nearly
all others out of the shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm import bloom
from patronage.llm.common import saved

LONGEST = 3
SUPPORT = 10
SHARDS = 4
UNDETERMINED = "und"
# Text handled at a time, and phrases a task counts before it passes them on.
_BLOCK = 2 << 20
_COUNTED = 300_000
# Parts with at least this share of a language's words are broadcast: there are few, but in very many phrases.
_COMMON_PART = 1e-4

_UPPER, _BREAKS = bytes(range(65, 91)), b".,;:!?\x0a\x0b\x0c\x0d"
_PLAIN = bytes.maketrans(_UPPER + _BREAKS + b"\t", _UPPER.lower() + b"\n" * len(_BREAKS) + b" ")
_KEY_BITS = 48
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)


def plain(texts: Iterable[str]) -> bytes:
    """Texts as one run of bytes: A-Z in lower case, one space between words and line ends between pieces."""
    return re.sub(rb"  +", b" ", "\n".join(texts).encode().translate(_PLAIN))


def blocks(data: bytes, size: int = _BLOCK) -> Iterator[tuple[bytes, int]]:
    """``data`` in stretches that end between words, each followed by the words its last phrases run into; and its own length."""
    start = 0
    while start < len(data):
        end = re.compile(rb"[ \n]|\Z").search(data, start + size).end() if start + size < len(data) else len(data)
        yield data[start:re.compile(rb"[^ \n]*" + rb" ?[^ \n]*" * (LONGEST - 2)).match(data, end).end()], end - start
        start = end


class Words:
    """Where the words of a block start and end, and which phrases they form."""

    def __init__(self, data: bytes, length: int):
        octets = np.frombuffer(data, np.uint8)
        self.inside = (octets != 32) & (octets != 10)
        edges = np.flatnonzero(np.diff(self.inside, prepend=False, append=False))
        self.data, self.octets, self.starts, self.ends = data, octets, edges[::2], edges[1::2]
        self.own = int(np.searchsorted(self.starts, length))
        # A word goes on if a single space parts it from the next.
        self.goes_on = (self.starts[1:] - self.ends[:-1] == 1) & (octets[self.ends[:-1]] == 32)

    def firsts(self, words: int) -> np.ndarray:
        """Numbers of the words that start a phrase of ``words`` words."""
        count = max(0, min(self.own, len(self.starts) - words + 1))
        whole = np.ones(count, bool)
        for i in range(words - 1):
            whole &= self.goes_on[i:i + count]
        return np.flatnonzero(whole)

    def keys(self, language: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the first words of the phrases, and the phrases' hashes."""
        if not len(self.starts):
            return []
        lengths = self.ends - self.starts
        offsets = lengths.cumsum() - lengths
        powers = np.full(lengths.max(), _MIX).cumprod()
        values = _LETTERS[self.octets[self.inside]]
        values *= powers[np.arange(len(values)) - np.repeat(offsets, lengths)]
        word = np.add.reduceat(values, offsets)
        word ^= word >> np.uint64(29)
        word *= _MIX
        salt, found = np.uint64(hash_text(language)), []
        for n in range(1, LONGEST + 1):
            firsts = self.firsts(n)
            key = np.full(len(firsts), salt)
            for i in range(n):
                key = (key ^ word[firsts + i]) * _MIX
                key ^= key >> np.uint64(32)
            found.append((firsts, (key >> np.uint64(64 - _KEY_BITS)).astype(np.int64)))
        return found


def hash_text(text: str) -> int:
    return int.from_bytes(text.encode()[:64], "little") % ((1 << 61) - 1)


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        texts = defaultdict(list)
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts[language].append(text)
        for language, own in texts.items():
            for data, length in blocks(plain(own)):
                yield language, Words(data, length)


def _shard_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases' hashes with their shard, length and count; a task belongs to one shard."""
    shard = TaskContext.get().partitionId() % SHARDS
    for language, words in _by_language(batches):
        for n, (_, keys) in enumerate(words.keys(language)):
            key, count = np.unique(keys, return_counts=True)
            yield pa.record_batch({"key": key + ((shard * LONGEST + n) << _KEY_BITS), "count": count})


def frequent_phrases(rows: DataFrame, support: int) -> DataFrame:
    """(language, phrase, words, count) of all phrases with ``support`` occurrences; a null phrase has the number of all words.

    ``rows`` has the columns language and text, neither of them null.
    """
    local = -(-support // SHARDS)
    # Most phrases are rare. Repeats within a block are summed already, so rows go straight to the shuffle:
    # a sum before it would hold and spill nearly all of them.
    counted = rows.mapInArrow(_shard_counts, "key bigint, count bigint").repartition("key").groupBy("key").agg(F.sum("count").alias("count"))
    place = F.shiftright("key", _KEY_BITS)
    candidates = saved(counted.where(F.col("count") >= local).select(
        (place % LONGEST).cast("int").alias("shard"), F.col("key").bitwiseAND(F.lit((1 << _KEY_BITS) - 1)).alias("key")).distinct())
    shared = rows.sparkSession.sparkContext.broadcast(bloom.build(candidates, LONGEST))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = defaultdict(Counter), Counter()

        def result() -> Iterator[pa.RecordBatch]:
            for (language, n), phrases in found.items():
                yield pa.record_batch([pa.array([language] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                       pa.array([n] * len(phrases), pa.int32()), pa.array(phrases.values(), pa.int64())],
                                      names=["language", "phrase", "words", "count"])
            found.clear()

        for language, words in _by_language(batches):
            total[language] += words.own
            for n, (firsts, keys) in enumerate(words.keys(language)):
                firsts = firsts[shared.value.may_hold(n, keys)]
                places = zip(words.starts[firsts].tolist(), words.ends[firsts + n].tolist())
                found[language, n + 1].update(words.data[a:b] for a, b in places)
            if sum(map(len, found.values())) > _COUNTED:
                yield from result()
        yield from result()
        yield pa.record_batch([pa.array(total, pa.string()), pa.nulls(len(total), pa.string()), pa.array([0] * len(total), pa.int32()),
                               pa.array(total.values(), pa.int64())], names=["language", "phrase", "words", "count"])

    return rows.mapInArrow(count, "language string, phrase string, words int, count bigint") \
        .groupBy("language", "phrase", "words").agg(F.sum("count").alias("count")) \
        .where(F.col("phrase").isNull() | (F.col("count") >= support))


def _with_count(phrases: DataFrame, counts: DataFrame, common: DataFrame, part: Column, to: str) -> DataFrame:
    """``phrases`` with the count of a part of each; very common parts, found in very many phrases, are looked up without a shuffle."""

    def named(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("language").alias("_language"), F.col("phrase").alias("_part"), F.col("count").alias(name))

    near = phrases.join(F.broadcast(named(common, "_common")), (F.col("language") == F.col("_language")) & (part == F.col("_part")), "left") \
        .drop("_language", "_part")
    # Found parts get a key of their own that no part has, so that they spread over all tasks.
    rest = F.when(F.col("_common").isNull(), part).otherwise(F.concat(F.lit("\n"), "phrase"))
    joined = near.join(named(counts, "_count"), (F.col("language") == F.col("_language")) & (rest == F.col("_part")), "left")
    return joined.withColumn(to, F.coalesce("_common", "_count")).drop("_language", "_part", "_common", "_count")


def collocations(df: DataFrame, text: str = "text", language: str = "lang", support: int = SUPPORT, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two or three words per language.

    Returns lang, rank, phrase, a (occurrences), l and r (those of its two parts
    at the weakest cut), n (all words of the language) and score, which is
    a * a / (l * r) in millionths. Phrases that occur mostly inside a longer
    one are left out; ties rank by occurrences, then by the phrase's bytes.

    Null languages are taken as ``und``; null and empty texts have no words, and
    an empty table has no phrases. Repeated rows count again.
    """
    rows = df.select(F.coalesce(F.col(language).cast("string"), F.lit(UNDETERMINED)).alias("language"), F.col(text).alias("text")) \
        .where("text <> ''")
    found = saved(frequent_phrases(rows, support))
    totals = found.where("phrase IS NULL").select("language", F.col("count").alias("n"))
    counts = found.where("phrase IS NOT NULL")
    common = counts.join(F.broadcast(totals), "language").where(F.col("count") >= F.col("n") * _COMMON_PART)

    phrases = counts.where("words > 1").select("language", "phrase", "words", F.col("count").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    first, rest = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - words)")
    for part, to in ((first, "l"), (rest, "r")):
        cuts = _with_count(cuts, counts, common, part, to)
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")}
    share = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide["a"] * wide["a"], wide["l"] * wide["r"])
    weakest = cuts.withColumn("score", share).groupBy("language", "phrase", "words", "a") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("language", "phrase", "words", "a", "cut.*")

    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    around = phrases.where("words = 3").select("language", F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("language", "phrase").agg(F.max("longer").alias("longer"))
    alone = weakest.join(around, ["language", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")

    order = "ORDER BY score DESC, a DESC, phrase"
    # Each of many groups keeps its best, so that the last ranking of a language has few rows.
    best = alone.withColumn("place", F.expr(f"row_number() OVER (PARTITION BY language, pmod(hash(phrase), 64) {order})")) \
        .where(F.col("place") <= most).withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY language {order})")) \
        .where(F.col("rank") <= most)
    return best.join(F.broadcast(totals), "language").select(
        F.col("language").alias("lang"), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
