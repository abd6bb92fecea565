"""Near-duplicate documents by SimHash fingerprints, linked with vantage-point trees.

A fingerprint sums up a text's word shingles in 64 bits; near copies differ in
few of them. Fingerprints within ``max_bits`` differ by at most half of that in
one of their two 32-bit halves, so one tree per half finds every link with a
small search radius. A tree splits fingerprints by their Hamming distance to a
vantage point; the triangle inequality says which ones lie close enough to the
boundary to have a partner on its other side, and only those are sent to both
sides. The upper levels are fitted on a bounded sample and deal fingerprints
out to shards; each shard grows its own tree over its members and compares
whole fingerprints exactly. Every link is found, whatever the sample.

Exact copies share one fingerprint and are compared once. Linked fingerprints
are hung on one member instead of being listed in pairs, and the groups are
joined across shards by ``components``.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import join_measured, saved, text_function
from patronage.operators.components import connected_components

SEED = 42
# At most so many fingerprints, and one in ten, are sampled to fit the trees that deal out shards.
SAMPLE_SIZE = 20_000
_SHARD_ROWS = 20_000
_LEAF_ROWS = 1_000
_HASHES_AT_ONCE = 1 << 16
_HALVES = (0, 32)


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of the ASCII-lower-cased words of a text; 0 if it has none."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = [b" ".join(words)] if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _HASHES_AT_ONCE):
        octets = hashes[i:i + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, text: str = "text", words_per_shingle: int = 3, to: str = "fingerprint") -> DataFrame:
    """``df`` with the SimHash of ``text`` as a bigint; null and blank texts have 0."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words_per_shingle) for t in texts), pa.int64())

    return df.withColumn(to, text_function(batch, "bigint")(F.col(text).cast("binary")))


def _split(part: np.ndarray, radius: int, random: np.random.Generator):
    """Best of a few (vantage point, boundary) choices; None if none halves the work or so."""
    best = None
    for point in part[random.integers(0, len(part), 6)]:
        counts = np.bincount(np.bitwise_count(part ^ point), minlength=33)
        inside = counts.cumsum()
        near = inside - np.concatenate([np.zeros(radius, np.int64), inside])[:len(inside)]
        work = inside ** 2 + (len(part) - inside + near) ** 2
        boundary = int(work.argmin())
        if best is None or work[boundary] < best[0]:
            best = int(work[boundary]), point, boundary
    return best[1:] if best[0] < 0.8 * len(part) ** 2 else None


def _sides(part: np.ndarray, point: np.uint32, boundary: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Members inside the boundary, and those outside or near enough to have a partner there."""
    distance = np.bitwise_count(part ^ point)
    return distance <= boundary, distance > boundary - radius


class VantageTree:
    """Upper levels of a vantage-point tree over one half of the fingerprints; its leaves are shards."""

    def __init__(self, sample: np.ndarray, radius: int, leaf: int, first: int):
        self.radius, self.leaves = radius, first
        self.root = self._grow(sample, leaf, np.random.default_rng(SEED))

    def _grow(self, part: np.ndarray, leaf: int, random: np.random.Generator):
        if len(part) > leaf and (found := _split(part, self.radius, random)):
            inside, outside = _sides(part, *found, self.radius)
            return *found, self._grow(part[inside], leaf, random), self._grow(part[outside], leaf, random)
        self.leaves += 1
        return self.leaves - 1

    def shards(self, part: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """(shard, positions of its members)."""
        out, todo = [], [(self.root, np.arange(len(part)))]
        while todo:
            node, members = todo.pop()
            if isinstance(node, int):
                out.append((node, members))
                continue
            point, boundary, near, far = node
            inside, outside = _sides(part[members], point, boundary, self.radius)
            todo += [(near, members[inside]), (far, members[outside])]
        return out


def _half(values: np.ndarray, shift: int) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(shift)).astype(np.uint32)


def _groups(values: np.ndarray, max_bits: int):
    """Groups of linked positions: each is taken out of the rest once, so no pair is listed."""
    rest, left = values.view(np.uint64), np.arange(len(values))
    while len(left) > 1:
        group, queue = [left[-1]], [rest[-1]]
        rest, left = rest[:-1], left[:-1]
        while queue and len(left):
            near = np.bitwise_count(rest ^ queue.pop()) <= max_bits
            if near.any():
                group.extend(left[near])
                queue.extend(rest[near])
                rest, left = rest[~near], left[~near]
        if len(group) > 1:
            yield np.array(group)


def links(values: np.ndarray, shift: int, max_bits: int):
    """Groups of linked fingerprints within one shard, through a tree over its members."""
    random, todo = np.random.default_rng(SEED), [np.arange(len(values))]
    part = _half(values, shift)
    while todo:
        members = todo.pop()
        if len(members) > _LEAF_ROWS and (found := _split(part[members], max_bits // 2, random)):
            todo += [members[side] for side in _sides(part[members], *found, max_bits // 2)]
            continue
        for group in _groups(values[members], max_bits):
            yield values[members[group]]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (u, v) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    rows = prints.count()
    share = min(0.1, SAMPLE_SIZE / max(rows, 1))
    chosen = F.pmod(F.hash("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = np.array([r[0] for r in prints.where(chosen).select("fingerprint").limit(2 * SAMPLE_SIZE).collect()], np.int64)
    leaf, trees, first = max(16, int(_SHARD_ROWS * share)), [], 0
    for shift in _HALVES:
        trees.append(VantageTree(_half(sample, shift), max_bits // 2, leaf, first))
        first = trees[-1].leaves
    second_tree = trees[0].leaves
    shared = prints.sparkSession.sparkContext.broadcast(trees)

    def deal(values: pa.Array) -> pa.Array:
        values = values.to_numpy(zero_copy_only=False)
        found = [s for tree, shift in zip(shared.value, _HALVES) for s in tree.shards(_half(values, shift))]
        shard = np.concatenate([np.full(len(m), s, np.int32) for s, m in found])
        row = np.concatenate([m for _, m in found])
        order = np.argsort(row, kind="stable")
        offsets = np.concatenate([[0], np.bincount(row, minlength=len(values)).cumsum()])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shard[order], pa.int32()))

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = list(links(group["fingerprint"].to_numpy(), _HALVES[int(key[0] >= second_tree)], max_bits))
        return pd.DataFrame({"u": np.concatenate([np.empty(0, np.int64), *found]),
                             "v": np.repeat(np.array([g.min() for g in found], np.int64), [len(g) for g in found])})

    shards = prints.select("fingerprint", F.explode(text_function(deal, "array<int>", rows=1 << 16)("fingerprint")).alias("shard"))
    return shards.groupBy("shard").applyInPandas(link, "u bigint, v bigint")


def _linked(df: DataFrame, id_column: str, text: str, words_per_shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Saved tables: id and fingerprint of every row; smallest id of every fingerprint; component of every linked fingerprint."""
    prints = saved(fingerprints(df.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text")),
                                "text", words_per_shingle).select("id", "fingerprint"))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = saved(connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
                   .withColumnRenamed("node", "fingerprint"))
    return prints, distinct, linked


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per row of ``df``: its id, ``fingerprint`` (bigint) and ``component_id``.

    The component is the smallest id reachable through links, the row's own
    included. Null and blank texts share fingerprint 0 and are linked like any
    other. Rows that repeat an id are each judged by their own text; rows
    without an id take the component of what they are linked to. Ids are integers.
    """
    prints, distinct, linked = _linked(df, id_column, text, words_per_shingle, max_bits)
    smallest = linked.join(distinct, "fingerprint").groupBy("component").agg(F.min("first").alias("component_id"))
    named = distinct.join(linked.join(smallest, "component"), "fingerprint", "left") \
        .select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(df: DataFrame, id_column: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """``df`` without near copies: of each group one row stays, that with the smallest id.

    Rows are judged by their own text: those that share an id, or have none,
    replace each other only within a group.
    """
    prints, distinct, linked = _linked(df, id_column, text, words_per_shingle, max_bits)
    # A group's row is known by its id and fingerprint; rows without an id come last.
    rank = F.struct(F.col("first").isNull(), "first", "fingerprint")
    best = linked.join(distinct, "fingerprint").groupBy("component").agg(F.min_by("fingerprint", rank).alias("best"))
    beaten = linked.join(best, "component").where("fingerprint != best").select("fingerprint", F.lit(True).alias("beaten"))
    judged = saved(prints.join(distinct, "fingerprint").join(beaten, "fingerprint", "left")
                   .select("id", "fingerprint", (F.col("beaten").isNull() & F.col("id").eqNullSafe(F.col("first"))).alias("stays")))
    by_id = judged.groupBy("id").agg(F.count("*").alias("rows"), F.bool_or("stays").alias("stays"))
    # Where an id stands for one row it decides; only the others' fingerprints are needed again.
    settled = saved(by_id.where("rows > 1 or not stays").select(F.col("id").alias("_id"), (F.col("rows") > 1).alias("_several")))
    own = F.col(id_column).cast("bigint").eqNullSafe(F.col("_id"))
    kept = join_measured(df, settled, own, "left_anti")
    several = saved(settled.where("_several"))
    if several.isEmpty():
        return kept
    staying = saved(judged.where("stays").join(several, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
                    .select(F.col("id").alias("_id"), F.col("fingerprint").alias("_print")).distinct())
    again = fingerprints(join_measured(df, several, own, "left_semi"), text, words_per_shingle, "_own_print")
    again = join_measured(again, staying, own & (F.col("_own_print") == F.col("_print")), "left_semi")
    return kept.unionByName(again.dropDuplicates([id_column, "_own_print"]).drop("_own_print"))
