"""Reasons for dropped lines, contact lists and shops compared, on small made-up tables and against separate customer tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from patronage.operators import campaigns, rejects
from patronage.plans import jobs
from patronage.plans.customer_table import build_customer_table, build_customer_tables
from patronage.sources import sinks
from patronage.sources.tables import LINEAGE_COLUMNS


def _line(invoice="1", customer="10", date="2024-01-01 10:00:00", quantity="2", price="1.00", file="a", day=2):
    return invoice, "S", "MUG", quantity, date, price, customer, "UK", file, day and dt.datetime(2024, 1, day)


def test_each_line_has_its_first_reason_and_the_earliest_copy_stays(spark):
    # Made-up export lines.
    rows = [_line(file="b", day=3), _line(file="c"), _line(file="a", day=3), _line(customer=" 10.0 ", file="b"), _line(file=None, day=None),
            _line(customer=None, date=None), _line(date="2023-02-30 10:00:00", invoice="C1"), _line(invoice="c2", quantity="-1"),
            _line(invoice="3", quantity="0", price=None), _line(invoice="4", quantity="abc", price="1,25"), _line(invoice=None)]
    raw = spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity string, invoice_date string, "
                                      "unit_price string, customer_id string, country string, source_file string, received_at timestamp_ntz")
    dropped, kept = rejects.split_lines(rejects.judged_lines(raw, LINEAGE_COLUMNS), "received_at", "source_file")
    counts = {(r["source_file"], r["reason"]): r["lines"] for r in rejects.reasons_by_file(dropped, kept, "source_file").collect()}
    assert counts == {("b", "kept"): 1, ("a", "kept"): 1, ("b", "repeated"): 1, ("c", "repeated"): 1, ("a", "repeated"): 1,
                      (None, "repeated"): 1, ("a", "no customer"): 1, ("a", "bad date"): 1, ("a", "cancelled"): 1,
                      ("a", "bad quantity"): 1, ("a", "bad amount"): 1}
    assert dropped.columns == [*raw.columns, "reason"]
    assert dropped.drop("reason").exceptAll(raw).isEmpty() and dropped.count() == len(rows) - 2


def test_judged_lines_are_kept_in_compressed_files_under_any_header(spark):
    # Made-up export lines.
    raw = spark.createDataFrame([("1", "10", "2024-01-01", "2", "1.0"), ("1", "10", "2024-01-01", "2", "1.0"), ("2", None, None, None, None)],
                                "`Invoice No` string, `Customer ID` string, `Invoice Date` string, Quantity string, `Unit Price` string")
    judged = rejects.judged_lines(raw, [])
    assert judged.inputFiles() and all(f.endswith(".parquet") for f in judged.inputFiles())
    assert judged.select("raw.*").exceptAll(raw).isEmpty() and judged.count() == 3
    assert sorted(str(r["reason"]) for r in judged.select("reason").collect()) == ["None", "None", "no customer"]


def test_kept_lines_are_the_clean_lines(spark, small_dir):
    report = jobs.rejected_lines(spark, small_dir)
    assert report.where("reason = 'kept'").agg(F.sum("lines")).first()[0] == jobs.clean_transactions(spark, small_dir).count()


def test_contacts_follow_rules_with_untidy_channels(spark, tmp_path):
    # Made-up customers and rules.
    customers = spark.createDataFrame([(1, "Champions", 5.0), (2, "Champions", 9.0), (3, "At Risk", 9.0), (4, "Hibernating", 1.0)],
                                      "customer_id bigint, segment string, predicted_clv double")
    rules = spark.createDataFrame([("Champions", 1, "gift", "Email, email,Email ,,", "high"), ("Other", 3, "wait", " Email", None),
                                   ("Hibernating", 2, "none", None, "low")],
                                  "segment string, position int, strategy string, channels string, priority string")
    contacts = campaigns.campaign_contacts(customers, rules)
    path = str(tmp_path / "lists")
    found = sinks.write_lists(contacts, path, "channel", "place").orderBy("channel", "place").collect()
    assert [tuple(r)[:4] + (r["strategy"],) for r in found] == [
        ("Email", 1, 2, "Champions", "gift"), ("Email", 2, 3, "At Risk", "wait"), ("Email", 3, 1, "Champions", "gift"),
        ("email", 1, 2, "Champions", "gift"), ("email", 2, 1, "Champions", "gift")]
    assert {"channel=Email", "channel=email"} <= set(os.listdir(path))


def test_each_shop_has_the_customer_table_of_its_own_receipts(spark, small_dir):
    lines = jobs.clean_receipt_lines(spark, small_dir).withColumn("store_code", F.when(F.col("store_code") != "S002", F.col("store_code"))) \
        .checkpoint()
    together = build_customer_tables(lines, "store_code").checkpoint()
    sizes = lines.groupBy("store_code").count().orderBy(F.desc("count")).collect()
    assert together.select("store_code").distinct().count() == len(sizes)
    for shop in (sizes[0][0], None, sizes[-1][0]):
        own = F.col("store_code").eqNullSafe(F.lit(shop))
        alone = build_customer_table(lines.where(own))
        assert together.where(own).drop("store_code").exceptAll(alone).isEmpty()
        assert together.where(own).count() == alone.count()


def test_shop_report_adds_up(spark, small_dir):
    report = jobs.shop_report(spark, small_dir).toPandas().sort_values("position")
    lines = jobs.clean_receipt_lines(spark, small_dir).toPandas()
    assert report["total_clv"].is_monotonic_decreasing and list(report["position"]) == list(range(1, len(report) + 1))
    assert report["revenue"].sum() == pytest.approx(lines["total_price"].sum())
    assert report["customers"].sum() == len(lines[["store_code", "customer_id"]].drop_duplicates())
