"""Connected components of a large graph, by alternating star contraction.

Each pass hangs every node's neighbours on the smallest node it knows: first
its larger neighbours, then its smaller ones. Both steps are a grouped minimum
and a join, so a node with very many neighbours is spread over tasks and no
neighbour list is ever built. The edges shrink to stars within a few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import ensure_checkpoint_dir


def _hang(edges: DataFrame) -> DataFrame:
    """(u, v) -> (u, v, m) with m the smallest of u and all its v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns u, v); the component is its smallest node.

    Loops and repeated edges are allowed; an empty edge table gives no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("u <> v").select("u", "v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        hung = _hang(large)
        small = hung.select("u", F.col("m").alias("v")).union(hung.select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = small.where("u <> v").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
