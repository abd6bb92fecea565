"""The command-line runner lists the table-level jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from patronage.__main__ import main


def test_runs_a_job_and_writes_it(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/kpi"
    main(["kpi_overview", small_dir, out])
    back = spark.read.parquet(out)
    assert back.count() == 1 and back.columns[0] == "customers"
