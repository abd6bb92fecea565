"""Write customer tables as UTF-8 CSV folders and read them back typed.

Spark writes one file per partition, each with the header row; text with
the delimiter or quotes is quoted (quotes doubled). Timestamps are printed
as ``yyyy-MM-dd HH:mm:ss``. Reading back with the writer's schema gives
the table again, which is how the exports are checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
RFM_EXPORT_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "predicted_clv",
                      "health_score", "segment")

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT}


def write_csv(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write ``df`` as a folder of UTF-8 CSV files with a header row."""
    (df.write.mode("overwrite" if overwrite else "errorifexists")
     .options(**_CSV_OPTIONS).csv(path))


def read_csv_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with the schema of ``like``."""
    return spark.read.options(**_CSV_OPTIONS).schema(like.schema).csv(path)


def export_customers(customers: DataFrame, path: str) -> DataFrame:
    """Write the whole customer table to ``path`` (replacing an earlier export); return it read back."""
    write_csv(customers, path)
    return read_csv_like(customers.sparkSession, path, customers)


def export_columns(customers: DataFrame, path: str, columns: Sequence[str] = RFM_EXPORT_COLUMNS) -> DataFrame:
    """Write the narrow customer file (``columns`` in that order); return it read back."""
    narrow = customers.select(*columns)
    write_csv(narrow, path)
    return read_csv_like(customers.sparkSession, path, narrow)


def write_lists(df: DataFrame, path: str, by: str, order: str) -> DataFrame:
    """Write one Parquet folder per value of ``by``, its rows in ``order`` over files of even size; return them read back."""
    (df.repartitionByRange(by, order).sortWithinPartitions(by, order)
     .write.mode("errorifexists").partitionBy(by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
