"""Why cleaning drops lines: every raw line with the first reason that applies, and counts per group.

Lines are judged with the expressions that ``clean_transactions`` uses, in one
scan, and written once with a number of their own. Which of several equal
lines stays is found by a grouped minimum, which Spark combines before the
shuffle; the others are then told apart by their numbers. So neither a line
that repeats millions of times nor a large export file ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.headers import CANONICAL
from patronage.functions.rows import computed_once
from patronage.operators import cleaning
from patronage.operators.conform import conform_columns
from patronage.session import work_path

KEPT = "kept"


def _reason() -> Column:
    """The first check that a line fails, in the order in which cleaning makes them; NULL for clean lines."""
    return (F.when(F.col("customer_id").isNull(), "no customer")
            .when(F.col("invoice_ts").isNull(), "bad date")
            .when(F.upper("invoice_no").startswith("C"), "cancelled")
            .when(~cleaning.is_positive("quantity"), "bad quantity")
            .when(~F.coalesce(cleaning.is_positive("total_price"), F.lit(False)), "bad amount"))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` from files that hold it column by column; a checkpoint of whole rows takes about three times the space."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def judged_lines(df: DataFrame, lineage: Sequence[str], mapping: dict[str, str] | None = None,
                 timestamp_formats: Sequence[str] = cleaning.DEFAULT_TIMESTAMP_FORMATS) -> DataFrame:
    """Raw lines with their reason, written once: ``line`` (a number), ``raw`` (the row as it came), ``clean``, ``reason``.

    ``clean`` holds the cleaned fields by which lines are compared; the
    ``lineage`` columns (file name, landing time) are not among them.
    """
    named = conform_columns(df, mapping)
    cleaning.validate_columns(named)
    id_type = "bigint" if cleaning.customer_ids_are_numeric(named) else "string"
    raw = F.struct(*[F.col(f"`{new}`").alias(old) for new, old in zip(named.columns, df.columns)])
    lines = named.withColumn("_raw", raw).drop(*lineage)
    lines = computed_once(lines, {
        "customer_id": cleaning.typed_id(lines, "customer_id", id_type),
        "invoice_ts": cleaning.parse_timestamp(F.col("invoice_ts"), lines.schema["invoice_ts"].dataType, timestamp_formats)})
    lines = cleaning.derive_amounts(cleaning.clean_quantities(cleaning.synthesize_invoices(lines)))
    lines = cleaning.fill_default_columns(lines)
    compared = [c for c in lines.columns if c != "_raw"]
    judged = lines.select(F.monotonically_increasing_id().alias("line"), F.col("_raw").alias("raw"),
                          F.struct(*sorted(compared, key=lambda c: (c not in CANONICAL, c))).alias("clean"),
                          _reason().alias("reason"))
    return _written(judged, "judged-lines")


def first_copies(judged: DataFrame, landed: str, file: str) -> DataFrame:
    """``line`` and ``file`` of the clean lines that stay: of equal ones, the first by landing time, then by file name.

    Lines without a landing time or file name come after those with one.
    """
    order = F.struct(F.col("raw")[landed].isNull().alias("undated"), F.col("raw")[landed].alias("landed"),
                     F.col("raw")[file].isNull().alias("unnamed"), F.col("raw")[file].alias("file"), "line")
    return judged.where("reason IS NULL").groupBy("clean").agg(F.min(order).alias("first")).select("first.line", "first.file")


def split_lines(judged: DataFrame, landed: str, file: str) -> tuple[DataFrame, DataFrame]:
    """(dropped, kept): every dropped line as it came, with its ``reason``; line number and file of every kept one."""
    kept = _written(first_copies(judged, landed, file), "kept-lines")
    repeated = judged.where("reason IS NULL").join(kept, "line", "left_anti").withColumn("reason", F.lit("repeated"))
    columns = ["raw", "reason"]
    dropped = judged.where("reason IS NOT NULL").select(*columns).unionByName(repeated.select(*columns))
    return dropped.select("raw.*", "reason"), kept


def reasons_by_file(dropped: DataFrame, kept: DataFrame, file: str) -> DataFrame:
    """Lines per file and reason, kept ones included."""
    parts = [dropped.select(F.col(file), "reason"), kept.select(F.col("file").alias(file), F.lit(KEPT).alias("reason"))]
    return parts[0].unionByName(parts[1]).groupBy(file, "reason").agg(F.count("*").alias("lines"))
