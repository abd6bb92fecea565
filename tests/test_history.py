"""Segment moves and prediction checks against customer tables built separately for each date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.operators import history
from patronage.plans import jobs
from patronage.plans.customer_table import build_customer_table


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return jobs.clean_transactions(spark, small_dir)


def test_month_end_segments_equal_a_table_built_for_that_month(spark, lines):
    found = history.monthly_segments(history.monthly_totals(lines)).toPandas()
    months = sorted(found["month"].unique())
    for month, after in [(months[0], months[1]), (months[11], months[12])]:
        cut = dt.datetime(after.year, after.month, 1)
        table = build_customer_table(lines.where(F.col("invoice_ts") < F.lit(cut).cast("timestamp_ntz")), snapshot=cut)
        expected = {r["customer_id"]: r["segment"] for r in table.select("customer_id", "segment").collect()}
        part = found[found["month"] == month]
        assert dict(zip(part["customer_id"], part["segment"])) == expected


def test_moves_of_a_month_cover_everyone_who_has_bought(spark, small_dir, lines):
    moves = jobs.segment_migration(spark, small_dir).toPandas()
    last = moves[moves["month"] == moves["month"].max()]
    assert last["customers"].sum() == lines.select("customer_id").distinct().count()
    assert moves.groupby(["month", "from_segment"])["share_pct"].sum().round(6).eq(100).all()
    assert set(moves[moves["month"] == moves["month"].min()]["from_segment"]) == {history.NOT_YET}


def test_backtest_compares_predictions_with_later_spend(spark, small_dir, lines):
    pdf = lines.toPandas()
    cutoff = pdf["invoice_ts"].max() - dt.timedelta(days=365)
    later = pdf[pdf["invoice_ts"] > cutoff].groupby("customer_id")["total_price"].sum()
    table = build_customer_table(lines.where(F.col("invoice_ts") <= F.lit(cutoff.to_pydatetime()).cast("timestamp_ntz"))).toPandas()
    table["actual"] = table["customer_id"].map(later).fillna(0)
    got = jobs.clv_backtest(spark, small_dir).toPandas().set_index("segment")
    for segment, part in table.groupby("segment"):
        row = got.loc[segment]
        assert row["customers"] == len(part)
        assert row["actual_revenue"] == pytest.approx(part["actual"].sum())
        assert row["mean_abs_error"] == pytest.approx((part["predicted_clv"] - part["actual"]).abs().mean())
        assert row["returned_pct"] == pytest.approx(100 * part["customer_id"].isin(later.index).mean())
