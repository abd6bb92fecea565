"""Global ranks and exact quantiles without a single-partition window or a full sort.

Ranks (``rank_columns``). ``Window.orderBy(x)`` with no partition key moves
every row into one task. Instead, rows are range-partitioned by (measure,
value, key) and written once, so that each keeps its partition. A window
inside each partition numbers the rows; a table with one row per partition
holds how many rows come before it. The key breaks ties, so a value held by a
third of all rows is still spread over many partitions.

Ties share the average of their row numbers. A value can only reach into
another partition if it is the first or last of its own; the row numbers of
those few values follow from counts and are joined as a second small table.

Quantiles (``quantile_values``). A mergeable sketch (``percentile_approx``)
brackets each wanted order statistic. Rows are then counted in about a thousand
sub-ranges of the bracket, and in sub-ranges of the one that holds the wanted
rank, until that holds a single value. The driver gets a thousand rows a pass,
whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import finite_or_null
from patronage.session import ensure_checkpoint_dir

# Rows per partition the ranking aims for; partitions grow in number with the data.
TARGET_BUCKET_ROWS = 1_000_000
SKETCH_ACCURACY = 20_000
_SUB_RANGES = 1_000


def _in_order(long: DataFrame, group: list[str], partitions: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their partition ``_b`` and the rows ``_before`` it, and first and last row of values at its edges."""
    ensure_checkpoint_dir(long.sparkSession)
    rows = long.repartitionByRange(partitions, *group, "_v", "_k").withColumn("_b", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "_b").agg(F.count("*").alias("_size"), F.min("_v").alias("_least"), F.max("_v").alias("_most")) \
        .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).checkpoint()
    placed = rows.join(F.broadcast(parts), [*group, "_b"])
    first = F.when(F.col("_v") == F.col("_least"), F.col("_before") + 1).otherwise(F.col("_before") + F.col("_size") - F.col("_n") + 1)
    last = F.when(F.col("_v") == F.col("_most"), F.col("_before") + F.col("_size")).otherwise(F.col("_before") + F.col("_n"))
    edges = placed.where("_v = _least OR _v = _most") \
        .groupBy(*group, "_b", "_v", "_least", "_most", "_before", "_size").agg(F.count("*").alias("_n")) \
        .groupBy(*group, "_v").agg(F.min(first).alias("_first"), F.max(last).alias("_last"))
    return placed.drop("_size", "_least", "_most"), edges


def rank_columns(df: DataFrame, measures: Sequence[str], key: str, n: int | None = None,
                 buckets: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """``df`` plus ``{m}_row`` (1-based, ascending (m, key)) and ``{m}_avg_rank`` per measure.

    ``key`` must be unique and the measures non-null. With ``within``, rows are
    ranked among those that share these columns, and ``key`` is unique there.
    """
    n = df.count() if n is None else n
    buckets = buckets or max(1, math.ceil(n / TARGET_BUCKET_ROWS))
    group = [*within, "_m"]
    long = df.select(*within, F.col(key).alias("_k"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("_m"), F.col(m).cast("double").alias("_v")) for m in measures])).alias("_mv")) \
        .select(*within, "_k", "_mv._m", "_mv._v")
    # Few rows need no partitions of their own: each measure is numbered as a whole.
    edges = None
    if buckets == 1:
        placed = long.withColumn("_b", F.lit(0)).withColumn("_before", F.lit(0))
    else:
        placed, edges = _in_order(long, group, buckets * len(measures))

    same_value = Window.partitionBy(*group, "_b", "_v")
    ranked = placed.withColumn("_row", F.row_number().over(Window.partitionBy(*group, "_b").orderBy("_v", "_k")) + F.col("_before")) \
        .withColumn("_lo", F.min("_row").over(same_value)).withColumn("_hi", F.max("_row").over(same_value))
    if edges is not None:
        ranked = ranked.join(F.broadcast(edges), [*group, "_v"], "left") \
            .withColumn("_lo", F.coalesce("_first", "_lo")).withColumn("_hi", F.coalesce("_last", "_hi"))
    ranked = ranked.withColumn("_avg", (F.col("_lo") + F.col("_hi")) / 2.0)
    wide_ranks = ranked.groupBy(*within, F.col("_k").alias(key)).agg(*[
        agg for m in measures for agg in (
            F.max(F.when(F.col("_m") == m, F.col("_row"))).cast("bigint").alias(f"{m}_row"),
            F.max(F.when(F.col("_m") == m, F.col("_avg"))).alias(f"{m}_avg_rank"))])
    return df.join(wide_ranks, [*within, key])


def _from_rank(vals: DataFrame, rank: int, low: float, high: float) -> tuple[float, float]:
    """The value at ``rank`` (from 0) in ascending order and the one after it; the search starts between ``low`` and ``high``."""
    v = F.col("_v")
    while True:
        width = (high - low) or 1.0
        part = F.when(v < low, -1).when(v > high, _SUB_RANGES + 1).when(v == high, _SUB_RANGES) \
            .otherwise(F.least(F.lit(_SUB_RANGES - 1), F.floor((v - low) / width * _SUB_RANGES)))
        parts = sorted(vals.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("_v").alias("least"), F.max("_v").alias("most"))
                       .collect())
        end = 0
        for i, p in enumerate(parts):
            end += p["n"]
            if rank < end:
                break
        if p["least"] == p["most"]:
            return p["least"], p["least"] if rank + 1 < end or i + 1 == len(parts) else parts[i + 1]["least"]
        low, high = p["least"], p["most"]


def quantile_values(df: DataFrame, value: str, probs: dict[str, float],
                    accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Exact quantiles of the finite values of ``value``, by linear interpolation at p x (n - 1)."""
    vals = df.select(finite_or_null(F.col(value).cast("double")).alias("_v")).where("_v IS NOT NULL")
    margin = 4.0 / accuracy
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs.values() for d in (-margin, margin)})
    head = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", edges, accuracy).alias("q")).first()
    if not head["n"]:
        return {name: None for name in probs}
    bracket = dict(zip(edges, head["q"]))
    out: dict[str, float | None] = {}
    for name, p in probs.items():
        position = p * (head["n"] - 1)
        a, b = _from_rank(vals, math.floor(position), bracket[max(0.0, p - margin)], bracket[min(1.0, p + margin)])
        out[name] = a + (b - a) * (position - math.floor(position))
    return out


def exact_quantiles(df: DataFrame, value: str, key: str | None, probs: dict[str, float]) -> DataFrame:
    """One row with a column per wanted quantile (see ``quantile_values``); ``key`` is unused."""
    values = quantile_values(df, value, probs)
    return df.sparkSession.range(1).select(
        *[F.lit(values[name]).cast("double").alias(name) for name in probs])
