"""Read the retail tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Load metadata carried by the invoice-line export, ignored when comparing lines.
LINEAGE_COLUMNS = ("source_file", "received_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def app_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_payments")


def pos_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_receipts")


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_metrics")


def web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_orders")


def playbook_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playbook_rules")


def campaign_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_plans")
