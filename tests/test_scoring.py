"""Segment rules over every score combination, and the customer table's invariants."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from patronage.operators.scoring import SEGMENTS, segment_expr
from patronage.plans import jobs


def expected_segment(r: int, f: int, m: int, frequency: int) -> str:
    fm = f + m
    if r >= 4:
        if fm >= 8:
            return "Champions"
        if fm >= 6:
            return "Loyal Customers"
        if fm == 5:
            return "Potential Loyalists"
        return "New Customers" if frequency <= 2 else "Potential Loyalists"
    if r == 3:
        if fm >= 6:
            return "Loyal Customers"
        return "Potential Loyalists" if fm >= 4 else "Other"
    if fm >= 6:
        return "At Risk"
    return "Other" if fm == 5 else "Hibernating"


def test_all_score_combinations(spark):
    combos = [(r, f, m, q) for r, f, m in itertools.product(range(1, 6), repeat=3) for q in (1, 2, 3)]
    df = spark.createDataFrame(combos, "r int, f int, m int, q bigint")
    got = df.select("r", "f", "m", "q", segment_expr(F.col("r"), F.col("f"), F.col("m"), F.col("q")).alias("s"))
    for row in got.collect():
        assert row["s"] == expected_segment(row["r"], row["f"], row["m"], row["q"])
        assert row["s"] in SEGMENTS


@pytest.fixture(scope="module")
def customers(spark, small_dir):
    return jobs.customer_table(spark, small_dir).toPandas()


def test_customer_table_invariants(customers):
    assert customers["customer_id"].is_unique
    assert customers["health_score"].between(0, 100).all()
    assert customers["p_alive"].between(0.02, 0.99).all()
    for col in ("r_score", "f_score", "m_score"):
        assert customers[col].between(1, 5).all()
    assert (customers["rfm_score"] == customers[["r_score", "f_score", "m_score"]].sum(axis=1)).all()
    assert (customers["tenure"] >= 1).all() and (customers["recency"] >= 0).all()


def test_customer_table_ignores_partitioning(spark, small_dir, customers):
    from patronage.operators.cleaning import clean_transactions
    from patronage.plans.customer_table import build_customer_table
    from patronage.sources import tables

    raw = tables.invoice_lines(spark, small_dir).repartition(13)
    other = build_customer_table(clean_transactions(raw, drop_columns=tables.LINEAGE_COLUMNS)).toPandas()
    merged = customers.merge(other, on="customer_id", suffixes=("", "_b"))
    assert len(merged) == len(customers)
    for col in ("segment", "health_score", "predicted_clv", "r_score", "f_score", "m_score"):
        assert (merged[col] == merged[f"{col}_b"]).all(), col


def test_flagship_plan_has_no_python_and_no_global_window(spark, small_dir):
    import contextlib
    import io
    import re

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.customers_from_lines(spark, small_dir).explain("formatted")
    plan = out.getvalue()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = re.findall(r"\(\d+\) Window\n.*\nArguments: (.*)", plan)
    assert windows
    for args in windows:
        partition = re.search(r"\], \[([^\]]*)\]", args)
        assert partition and partition.group(1).strip(), args
