"""Mixing sources to target weights by hash thresholds, without sorting documents.

Each document has a fixed place in its source: the hash of its id. A source
whose target is 1.3 times its size takes every document once and those below a
threshold once more. The threshold comes from nested histograms: sizes are
summed by source and leading hash bits, the bucket in which the budget runs
out is found, and only that bucket is summed again by finer bits, down to
single hash values. Everything is DataFrame operations over one narrow saved
table; a source that holds a third of the corpus is summed map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.common import WORD_PATTERN, join_measured, saved

# Leading hash bits that each histogram tells apart; the last one separates single places.
_LEVELS = (12, 24, 64)


def source_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: shares of the budget, in proportion to weight.

    ``budget`` is a multiple of all sizes. No target exceeds ``most`` times its
    source's size; what is cut off is shared again by weight among the others.
    One row per source passes through one window.
    """
    cap, weight = F.col("source_size") * F.lit(float(most)), F.col("weight").cast("double")
    fullest = Window.orderBy(cap / weight, F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    total = F.sum("source_size").over(every) * F.lit(float(budget))
    left = total - F.coalesce(F.sum(cap).over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum(weight).over(fullest.rowsBetween(0, Window.unboundedFollowing))
    shared = sources.withColumn("_level", left / weights).withColumn("_free", F.col("_level") * weight < cap)
    # Sources come in the order in which they fill up, so the first that does not sets the level for the rest.
    level = F.min(F.when(F.col("_free"), F.struct(cap / weight, F.col("_level")))).over(every)["_level"]
    return shared.withColumn("target", F.least(cap, F.coalesce(level * weight, cap))).drop("_level", "_free")


def sized_documents(df: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``df`` with ``_source`` (never null), ``_size`` (words) and ``_place`` (hash of the id)."""
    return df.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        "_size": F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint"),
        "_place": F.xxhash64(F.lit("place"), F.col(id_column))})


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source of ``budgets`` (_source, extra): the place ``edge`` at which ``extra`` words are full.

    ``with_edge`` says whether the document at the edge brings the sum closer.
    Sources whose budget is zero have no row.
    """
    left, inside = budgets.where("extra > 0"), sized
    for bits in _LEVELS:
        bucket = F.shiftright("_place", 64 - bits)
        sums = inside.groupBy("_source", bucket.alias("_bucket")).agg(F.sum("_size").alias("words")).where("words > 0")
        filled = F.sum("words").over(Window.partitionBy("_source").orderBy("_bucket"))
        edges = saved(sums.join(left.select("_source", "extra"), "_source").withColumn("before", filled - F.col("words"))
                      .where("before < extra AND before + words >= extra")
                      .select("_source", "_bucket", (F.col("extra") - F.col("before")).alias("extra"), "words"))
        left = edges
        at = edges.select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"))
        inside = join_measured(sized, at, (F.col("_source") == F.col("_s")) & (bucket == F.col("_b")), "left_semi")
    return left.select("_source", F.col("_bucket").alias("edge"), (F.col("extra") * 2 >= F.col("words")).alias("with_edge"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """One row per source: its size, target, full copies and threshold; weights repeat over the sources in order."""
    sizes = saved(sized.groupBy("_source").agg(F.sum("_size").alias("source_size")))
    order = F.row_number().over(Window.orderBy(F.col("_source") == "", "_source")) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), order % len(weights) + 1))
    targets = saved(source_targets(weighted.withColumnRenamed("_source", "source"), budget, most)
                    .withColumnRenamed("source", "_source")
                    .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                    .withColumn("extra", F.col("target") - F.col("copies") * F.col("source_size")))
    return saved(targets.join(thresholds(sized, targets), "_source", "left")
                 .select(F.col("_source").alias("_key"), F.struct("source_size", "target", "copies", "edge", "with_edge").alias("_plan")))


def _apply(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan and ``_times``, how often the mix takes them."""
    edge = F.col("_plan.edge")
    again = (F.col("_place") < edge) | ((F.col("_place") == edge) & F.col("_plan.with_edge"))
    return join_measured(rows, plan, F.col("_source") == F.col("_key"), "inner") \
        .withColumn("_times", (F.col("_plan.copies") + F.coalesce(again, F.lit(False)).cast("int")).cast("int"))


def mixing_report(df: DataFrame, weights: tuple[float, ...], budget: float, most: float = 2.0,
                  id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: its id, size in words, its source's size and target, and the words the mix takes from it.

    Null texts have size 0 and null sources form one source, last in order.
    Rows that repeat an id share a place and are taken together, and so are
    those without an id. An empty table gives no rows.
    """
    rows = df.select(F.col(id_column), F.col(text), F.col(source))
    sized = saved(sized_documents(rows, id_column, text, source).select(id_column, "_source", "_size", "_place"))
    return _apply(sized, mixing_plan(sized, weights, budget, most)).select(
        id_column, F.col("_size").alias("size"), "_plan.source_size", "_plan.target", (F.col("_size") * F.col("_times")).alias("taken"))


def mixed(df: DataFrame, weights: tuple[float, ...], budget: float, most: float = 2.0,
          id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``df`` as the mix takes it: each document as many times as its source's plan says, possibly not at all.

    Texts stay in place: only ids, sizes and sources are saved to find the plan.
    Other columns may have any names.
    """
    rows = df.select(F.struct("*").alias("_row"))
    sized = sized_documents(rows, f"_row.{id_column}", f"_row.{text}", f"_row.{source}")
    plan = mixing_plan(saved(sized.select("_source", "_size", "_place")), weights, budget, most)
    taken = _apply(sized, plan).where("_times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")
