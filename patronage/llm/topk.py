"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. A block of rows is stored as bitmaps: one
for each bit of each component, with a bit per row. For a query, the slices
that its components' bits select are added with bitmap arithmetic (carry-save
adders), which gives the scores of all rows of the block as slices again. The
best rows are then found from the most significant slice downward; rows still
tied at the boundary are settled by id.

Queries are written to the shared work folder once. The task that holds a block
of rows builds its slices once and reads the queries from there, part by part,
so neither rows nor queries are copied for each other in a shuffle. Only the
best few rows of a block for each query go on to the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import saved
from patronage.session import work_path

_BLOCK_ROWS = 8_192
_LEAST_ROWS = 512
_QUERIES_READ = 1_024


def quantised(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """``df`` with ``vector`` as whole numbers floor(scale * x); vectors with a null or non-finite part are dropped."""
    usable = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return df.where(usable).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def slices(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps [component, bit, word] of ``vectors`` less their smallest value, and that value per component."""
    low = vectors.min(axis=0)
    rest = (vectors - low).T.astype(np.uint64)
    bits = max(1, int(rest.max(initial=0)).bit_length())
    rows = np.zeros((rest.shape[0], -(-rest.shape[1] // 64) * 64), np.uint64)
    rows[:, :rest.shape[1]] = rest
    planes = np.stack([np.packbits((rows >> np.uint64(b)).astype(np.uint8) & 1, axis=1, bitorder="little")
                       for b in range(bits)], axis=1)
    return np.ascontiguousarray(planes).view(np.uint64), low


def added(index: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Slices, least significant first, of every row's inner product with ``query``, up to a constant.

    Negative weights add the complement of a component's bits instead.
    """
    bits, out, columns = index.shape[1], [], {}
    signed = np.where((query < 0)[:, None, None], ~index, index)
    weights = np.abs(query)
    for shift in range(int(weights.max(initial=0)).bit_length()):
        chosen = signed[(weights >> shift) & 1 == 1]
        for b in range(bits):
            columns.setdefault(shift + b, []).append(chosen[:, b])
    place = 0
    while place in columns or place <= max(columns, default=-1):
        column = np.concatenate(columns.pop(place, [np.empty((0, index.shape[2]), np.uint64)]))
        carries = []
        while len(column) > 1:
            thirds = len(column) // 3
            if thirds:
                a, b, c = column[:thirds], column[thirds:2 * thirds], column[2 * thirds:3 * thirds]
                either = a ^ b
                carries.append((a & b) | (either & c))
                column = np.concatenate([either ^ c, column[3 * thirds:]])
            else:
                carries.append(column[:1] & column[1:])
                column = column[:1] ^ column[1:]
        out.append(column[0] if len(column) else np.zeros(index.shape[2], np.uint64))
        if carries:
            columns.setdefault(place + 1, []).extend(carries)
        place += 1
    return out


def best_rows(sums: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Bitmap of the k best allowed rows and all that tie with the last of them."""
    sure, open_ = np.zeros_like(allowed), allowed
    for plane in reversed(sums):
        more = sure | (open_ & plane)
        n = int(np.bitwise_count(more).sum())
        if n > k:
            open_ = open_ & plane
        else:
            sure, open_ = more, open_ & ~plane
            if n == k:
                return sure
    return sure | open_


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search_block(ids: np.ndarray, vectors: np.ndarray, asked: Iterable[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[pa.RecordBatch]:
    """For each part (ids, vectors) of the queries, the k best rows of one block for each query, itself excluded."""
    index, _ = slices(vectors)
    every = np.packbits(np.arange(index.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    for query_ids, queries in asked:
        found = []
        for query_id, query in zip(query_ids, queries):
            own = np.zeros(index.shape[2] * 64, bool)
            own[:len(ids)] = ids == query_id
            allowed = every & ~np.packbits(own, bitorder="little").view(np.uint64)
            rows = _positions(best_rows(added(index, query), allowed, k))
            scores = vectors[rows] @ query
            order = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(order), query_id), ids[rows[order]], scores[order]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def _unpacked(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of (id, vector) rows; vectors shorter than ``width`` end in zeros."""
    lengths = pa.compute.list_value_length(batch[1]).to_numpy()
    vectors = np.zeros((batch.num_rows, width), np.int64)
    vectors[np.arange(width) < lengths[:, None]] = batch[1].flatten().to_numpy()
    return batch[0].to_numpy(), vectors


def _search(files: list[str], width: int, k: int):
    """Search of Arrow batches, each a block of rows, for the queries in ``files``."""

    def asked() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for file in files:
            system, path = FileSystem.from_uri(file)
            with pq.ParquetFile(path, filesystem=system) as queries:
                for batch in queries.iter_batches(_QUERIES_READ):
                    yield _unpacked(batch, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search_block(*_unpacked(batch, width), asked(), k)

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, id_column: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` best rows of ``vectors`` by inner product: query_id, rank, vec_id, score.

    Components are quantised to floor(scale * x). Ties go to the smaller id; a
    row never matches a query of its own id. Vectors that are null or hold null
    or non-finite parts take no part, nor do rows without an id. Queries that
    repeat an id are asked once per different vector. Shorter vectors count as
    if they ended in zeros, empty ones too. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    candidates = saved(_quantised_rows(vectors, id_column, vector, scale))
    folder = work_path(spark, "vector-queries")
    _quantised_rows(queries, id_column, vector, scale).distinct().write.parquet(folder)
    rows, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    search = _search(spark.read.parquet(folder).inputFiles(), max(1, width or 0), k)
    # Blocks of full size where there are many rows, smaller ones where tasks would stand idle.
    parts = max(-(-rows // _BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-rows // _LEAST_ROWS)), 1)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.repartition(parts).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _quantised_rows(df: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    rows = quantised(df.where(F.col(id_column).isNotNull()), vector, scale)
    return rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("vector"))
