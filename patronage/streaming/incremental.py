"""Load newly landed export files into the clean-line table, idempotently.

Each run finds the export files (``source_file``) that the load log does
not list yet, takes them in landing order (``received_at``), cleans them as
``clean_transactions`` does and merges them into the ``LineStore``; only
then are the files appended to the log. A run stopped at any point can be
restarted: files merged but not yet logged are merged again, which adds
nothing. Late and re-sent files are merged like any other. Lines that name
no file cannot be logged, so every run merges them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.cleaning import clean_lines_unchecked, refuse_text_id, text_id
from patronage.session import ensure_checkpoint_dir
from patronage.sources.tables import LINEAGE_COLUMNS
from patronage.streaming.line_store import LINE_COLUMNS, LineStore, month_key, path_exists


class IncrementalLoad:
    """Clean-line table and load log under ``root`` (shared storage)."""

    def __init__(self, spark: SparkSession, root: str, id_type: str = "bigint"):
        self.spark = spark
        self.root = root
        self.store = LineStore(spark, os.path.join(root, "lines"), "invoice_month", month_key)
        self.log_path = os.path.join(root, "loaded_files")
        self.id_type = id_type
        ensure_checkpoint_dir(spark)

    def loaded_files(self) -> DataFrame:
        if path_exists(self.spark, self.log_path):
            return self.spark.read.parquet(self.log_path)
        return self.spark.createDataFrame([], "source_file string, landed_at timestamp_ntz, run int")

    def pending(self, raw: DataFrame) -> DataFrame:
        """One row per file not loaded yet: its landing time and an example of a text id, if it has any.

        Lines without a file name are always pending, as one row.
        """
        files = raw.groupBy("source_file").agg(F.min("received_at").alias("landed_at"), F.max(text_id()).alias("text_id"))
        loaded = self.loaded_files().select(F.col("source_file").alias("_loaded"))
        return files.join(loaded, F.col("source_file") == F.col("_loaded"), "left_anti")

    def run(self, raw: DataFrame, max_files: int | None = None) -> int:
        """Load all pending files, or the first ``max_files`` to land, and lines without a file name; returns the number of files.

        ``raw`` is read twice however many files are pending: to list them and to load them.
        """
        todo = self.pending(raw).checkpoint()
        files = todo.where("source_file is not null")
        if max_files is not None:
            files = files.orderBy("landed_at", "source_file").limit(max_files).checkpoint()
            todo = files.unionByName(todo.where("source_file is null"))
        found = todo.agg(F.count(F.lit(1)).alias("parts"), F.count("source_file").alias("files"), F.max("text_id").alias("text_id")).first()
        if not found["parts"]:
            return 0
        if self.id_type == "bigint":
            refuse_text_id(found["text_id"])
        names = todo.select(F.col("source_file").alias("_file"))
        batch = raw.join(names, F.col("source_file").eqNullSafe(F.col("_file")), "left_semi")
        self.store.merge(clean_lines_unchecked(batch, drop_columns=LINEAGE_COLUMNS, id_type=self.id_type))
        if not found["files"]:
            return 0
        run_id = self.loaded_files().select(F.coalesce(F.max("run"), F.lit(0))).first()[0] + 1
        files.select("source_file", "landed_at", F.lit(run_id).alias("run")).write.mode("append").parquet(self.log_path)
        return found["files"]

    def run_all(self, raw: DataFrame, files_per_run: int | None = None) -> int:
        """Repeat ``run`` until no file is pending; returns the number of runs."""
        runs = 0
        while self.run(raw, files_per_run):
            runs += 1
            if files_per_run is None:
                break
            raw = raw.where("source_file is not null")  # the first run took the others
        return runs

    def lines(self) -> DataFrame:
        """The clean-line table: one row per distinct clean line."""
        if not self.store.exists():
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in LINE_COLUMNS))
        return self.store.lines()
