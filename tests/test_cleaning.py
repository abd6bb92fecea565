"""Header conforming, validation and cleaning rules on small made-up tables and the odd sample."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from patronage.functions import rows as whole_rows
from patronage.functions.headers import normalise_header, plan_column_mapping
from patronage.functions.rows import computed_once
from patronage.operators import cleaning
from patronage.operators.conform import conform_columns
from patronage.sources import tables


def targets(columns):
    return {r["source_column"]: r["target"] for r in plan_column_mapping(columns)}


def test_header_rules():
    assert normalise_header("  Price (Rs.) ") == "price"
    assert normalise_header("Customer ID") == "customer_id"
    got = targets(["User_ID", "Product_ID", "Price (Rs.)", "Discount (%)", "Final_Price(Rs.)", "Purchase_Date"])
    assert got == {"User_ID": "customer_id", "Product_ID": "stock_code", "Price (Rs.)": "unit_price",
                   "Discount (%)": None, "Final_Price(Rs.)": "total_price", "Purchase_Date": "invoice_ts"}
    assert targets(["Buyer Ref", "Created Time", "Net Value", "Receipt Code"]) == {
        "Buyer Ref": "customer_id", "Created Time": "invoice_ts", "Net Value": "total_price",
        "Receipt Code": "invoice_no"}


def test_alias_clash_keeps_the_leftmost(spark):
    df = spark.createDataFrame([("u1", dt.datetime(2024, 1, 1), 5.0, "DE", "EU")],
                               "user_id string, date timestamp, amount double, Country string, Region string")
    assert conform_columns(df).columns == ["customer_id", "invoice_ts", "total_price", "country", "Region"]


def test_minimal_table_gets_defaults(spark):
    rows = [(" u1", dt.datetime(2024, 1, 1, 10), 5.0), ("u1 ", dt.datetime(2024, 1, 1, 18), 7.0),
            ("u2", dt.datetime(2024, 1, 2), -1.0), (None, dt.datetime(2024, 1, 2), 3.0)]
    df = spark.createDataFrame(rows, "user_id string, date timestamp, amount double")
    out = cleaning.clean_transactions(df).orderBy("total_price").collect()
    assert [r["invoice_no"] for r in out] == ["ORD-u1-20240101", "ORD-u1-20240101"]
    assert {r["country"] for r in out} == {"Unknown"} and {r["stock_code"] for r in out} == {"ITEM"}
    assert [r["quantity"] for r in out] == [1.0, 1.0]


@pytest.mark.parametrize("drop, message", [
    ("customer_id", "no customer column"), ("invoice_date", "no date column"),
    ("unit_price", "no amount column")])
def test_missing_columns_are_named(spark, small_dir, drop, message):
    raw = tables.invoice_lines(spark, small_dir).drop(drop)
    assert cleaning.validation_error(raw, drop_columns=tables.LINEAGE_COLUMNS) == message
    with pytest.raises(cleaning.TransactionError, match=message):
        cleaning.clean_transactions(raw, drop_columns=tables.LINEAGE_COLUMNS)


def test_nothing_survives(spark):
    df = spark.createDataFrame([("1", "2024-01-01 00:00:00", "-2", "1.0")],
                               "customer_id string, invoice_date string, quantity string, price string")
    assert cleaning.validation_error(df) == "no valid rows"


def test_odd_sample_cleans(spark):
    raw = tables.invoice_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    clean = cleaning.clean_transactions(raw, drop_columns=tables.LINEAGE_COLUMNS)
    pdf = clean.toPandas()
    assert len(pdf) == len(pdf.drop_duplicates())
    assert (pdf["quantity"] > 0).all() and (pdf["total_price"] > 0).all()
    assert pdf["customer_id"].notna().all() and pdf["invoice_ts"].notna().all()
    assert not pdf["invoice_no"].str.upper().str.startswith("C").any()


def test_each_text_field_is_parsed_once(spark, small_dir):
    raw = tables.invoice_lines(spark, small_dir)
    clean = cleaning.clean_transactions(raw, drop_columns=tables.LINEAGE_COLUMNS, id_type="bigint", check_rows=False)
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(quantity") == 1 and plan.count("RLIKE(unit_price") == 1


def test_computed_columns_keep_their_place(spark):
    df = spark.createDataFrame([(1, "2", 3)], "`a.b` int, n string, c int")
    out = computed_once(df, {"n": F.col("n").cast("int"), "new": F.lit(5)})
    assert out.columns == ["a.b", "n", "c", "new"] and tuple(out.first()) == (1, 2, 3, 5)


def test_lines_are_shuffled_before_copies_are_dropped(spark):
    # Zeros of both signs count as equal.
    lines = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", 1.0), (None, 1.0), (None, 1.0)], "`stock.code` string, price double")
    once = cleaning.dedupe_lines(lines)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(map(tuple, once.collect()), key=str) == [("a", 0.0), ("a", 1.0), (None, 1.0)]


def test_tasks_that_compare_lines_grow_in_number_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(whole_rows, "TASK_ROWS", 5)
    raw = spark.createDataFrame([(str(i % 100), "2024-01-02 10:00:00", "1", "5", "i1", "s1", "FR") for i in range(120)],
                                "customer_id string, date string, quantity string, price string, invoice string, stock_code string, country string")
    clean = cleaning.clean_transactions(raw)
    assert clean.count() == 100
    assert clean.rdd.getNumPartitions() == 24 == cleaning.dedupe_lines(raw).rdd.getNumPartitions()


def test_usual_date_layout_is_read_like_its_pattern(spark):
    # Made-up dates, some of them impossible or only close to the layout.
    texts = ["2023-03-26 02:30:00", "2023-02-30 10:00:00", "2024-02-29 23:59:59", "2023-01-01 24:00:00", "0000-01-01 00:00:00",
             "2023-1-01 00:00:00", " 2023-01-01 00:00:00", "2023-01-01 00:00:00\n", "2023-01-01T00:00:00", "2023-01-01", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    usual = cleaning.parse_timestamp(F.col("text"), df.schema["text"].dataType, ["yyyy-MM-dd HH:mm:ss"])
    pattern = F.when(F.try_to_timestamp("text", F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), F.to_timestamp_ntz("text", F.lit("yyyy-MM-dd HH:mm:ss")))
    found = df.select(usual.eqNullSafe(pattern), usual.isNotNull()).collect()
    assert all(r[0] for r in found)
    assert [r[1] for r in found] == [True, False, True, False, True] + [False] * 7
