"""Give transaction columns their canonical names.

One projection renames the columns; nothing is scanned. The mapping is
decided from the headers alone (see ``patronage.functions.headers``), and an
explicit ``mapping`` always wins, for sources whose headers no rule covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from patronage.functions.headers import CANONICAL, plan_column_mapping


def conform_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns to canonical names; unmapped columns pass through.

    ``mapping`` maps source column -> canonical name and is applied before
    the alias and substring rules. A column that loses a contested name
    keeps its own name, made unique if it collides with a canonical one.
    """
    mapping = dict(mapping or {})
    explicit_targets = set(mapping.values())
    rest = [c for c in df.columns if c not in mapping]
    planned = {r["source_column"]: r["target"] for r in plan_column_mapping(rest)
               if r["target"] is not None and r["target"] not in explicit_targets}
    names = []
    used: set[str] = set()
    for c in df.columns:
        target = mapping.get(c) or planned.get(c)
        if target is None:
            target = c
            while target in CANONICAL or target in used:
                target = f"{target}_src"
        used.add(target)
        names.append(target)
    return df.toDF(*names)


MAPPING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("source_column", T.StringType(), False),
    T.StructField("normalised", T.StringType(), False),
    T.StructField("alias_target", T.StringType(), True),
    T.StructField("fuzzy_target", T.StringType(), True),
    T.StructField("target", T.StringType(), True),
])


def column_mapping_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: normalised header, alias and substring targets.

    Built from the schemas only (a few rows per table), so it runs on the
    driver without reading any data.
    """
    rows = []
    for name, df in tables.items():
        for r in plan_column_mapping(df.columns):
            rows.append((name, r["position"], r["source_column"], r["normalised"],
                         r["alias_target"], r["fuzzy_target"], r["target"]))
    return spark.createDataFrame(rows, MAPPING_SCHEMA)


def alias_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Alias lookup per column: table_name, position, source_column, normalised, alias_target."""
    return column_mapping_report(spark, tables).select(
        "table_name", "position", "source_column", "normalised", "alias_target")


def fuzzy_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Substring-rule result for the columns no alias names."""
    return (column_mapping_report(spark, tables)
            .where("alias_target IS NULL")
            .select("table_name", "position", "source_column", "fuzzy_target"))
