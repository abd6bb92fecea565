"""Distributed global ranks and exact quantiles against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.operators.ranking import exact_quantiles, rank_columns
from patronage.operators.scoring import bucket_expr


def _frame(spark, values):
    pdf = pd.DataFrame({"id": np.arange(len(values), dtype=np.int64), "v": np.asarray(values, dtype=float)})
    return spark.createDataFrame(pdf), pdf


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_rank_matches_pandas_with_a_hot_value(spark, buckets):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 40, 900).astype(float)
    values[:300] = 5.0  # a third of all rows share one value
    df, pdf = _frame(spark, values)
    df = df.withColumn("w", -df["v"])
    got = rank_columns(df, ["v", "w"], "id", buckets=buckets).toPandas().sort_values("id")
    for col, vals in (("v", pdf["v"]), ("w", -pdf["v"])):
        frame = pd.DataFrame({"id": pdf["id"], "x": vals})
        expected_avg = frame["x"].rank(method="average").to_numpy()
        expected_row = frame.sort_values(["x", "id"]).assign(row=np.arange(1, len(frame) + 1)).sort_values("id")
        assert np.allclose(got[f"{col}_avg_rank"].to_numpy(), expected_avg)
        assert (got[f"{col}_row"].to_numpy() == expected_row["row"].to_numpy()).all()


def test_buckets_follow_the_integer_formula(spark):
    n = 7
    df = spark.range(1, n + 1).withColumn("b", bucket_expr(F.col("id"), F.lit(n)))
    assert [r["b"] for r in df.orderBy("id").collect()] == [1, 1, 2, 3, 4, 5, 5]
    one = spark.range(1, 2).withColumn("b", bucket_expr(F.col("id"), F.lit(1)))
    assert one.first()["b"] == 3


@pytest.mark.parametrize("n", [1, 2, 10, 501])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = rng.normal(size=n).round(2)
    df, _ = _frame(spark, values)
    row = exact_quantiles(df, "v", "id", {"q1": 0.25, "med": 0.5, "q3": 0.75, "p95": 0.95}).first()
    for name, p in {"q1": 0.25, "med": 0.5, "q3": 0.75, "p95": 0.95}.items():
        assert row[name] == pytest.approx(float(np.percentile(values, 100 * p)))


def test_exact_quantiles_with_heavy_ties(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([np.ones(700), rng.integers(2, 30, 1300)]).astype(float)
    df, _ = _frame(spark, values)
    row = exact_quantiles(df, "v", "id", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    for name, p in {"q1": 0.25, "med": 0.5, "q3": 0.75}.items():
        assert row[name] == pytest.approx(float(np.percentile(values, 100 * p)))


def test_many_partitions_do_not_grow_the_plan(spark):
    df = spark.range(3_000).withColumn("v", (F.col("id") % 50).cast("double"))
    few, many = (rank_columns(df, ["v"], "id", buckets=b) for b in (10, 1_000))
    assert few._jdf.queryExecution().optimizedPlan().toString().count("\n") == \
        many._jdf.queryExecution().optimizedPlan().toString().count("\n")
    assert many.agg(F.sum("v_row"), F.countDistinct("v_avg_rank")).first() == (3_000 * 3_001 // 2, 50)
