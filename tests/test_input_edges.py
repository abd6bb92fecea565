"""Inputs that are easy to misread: odd numbers, date layouts, white space, encodings and header spellings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patronage.functions.numeric import parse_number, strip_space
from patronage.operators import cleaning
from patronage.operators.customers import purchase_aggregates
from patronage.sources import sinks
from patronage.streaming.incremental import IncrementalLoad


def test_only_plain_numbers_are_read(spark):
    texts = ["5", " 12.5 ", "-1e2", ".5", "5f", "12.5d", "0x1p3", "1,25", "NaN", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in got] == [5.0, 12.5, -100.0, 0.5] + [None] * 7


def test_outer_white_space_includes_tabs(spark):
    assert spark.range(1).select(strip_space(F.lit("\t a b\r\n"))).first()[0] == "a b"


def test_dates_keep_their_wall_clock_and_layout(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("12/1/2010 8:26",), ("2023-02-30 10:00:00",)], "invoice_ts string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        every = [r[0] for r in cleaning.clean_timestamps(df).collect()]
        one = [r[0] for r in cleaning.clean_timestamps(df, formats=("yyyy-MM-dd HH:mm:ss",)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert every == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2010, 12, 1, 8, 26)]
    assert one == every[:1]


def test_lines_without_an_invoice_number_are_one_order(spark):
    lines = spark.createDataFrame([(1, None), (1, None)], "customer_id bigint, invoice_no string") \
        .withColumns({"total_price": F.lit(2.0), "quantity": F.lit(1.0), "invoice_ts": F.expr("TIMESTAMP_NTZ '2024-01-01'")})
    assert purchase_aggregates(lines).first()["frequency"] == 1


def test_exports_keep_outer_blanks(spark, tmp_path):
    df = spark.createDataFrame([(" Germany ",)], "country string")
    sinks.write_csv(df, str(tmp_path / "out"))
    assert sinks.read_csv_like(spark, str(tmp_path / "out"), df).first()[0] == " Germany "


def test_text_ids_stop_a_numeric_load_before_it_writes(spark, tmp_path):
    raw = spark.createDataFrame(
        [("1", "A", "1", "2024-01-01 10:00:00", "2.0", "AB1", "France", "x.csv", dt.datetime(2024, 1, 2))],
        "invoice string, stock_code string, quantity string, invoice_date string, unit_price string, customer_id string, "
        "country string, source_file string, received_at timestamp_ntz")
    load = IncrementalLoad(spark, str(tmp_path / "load"))
    with pytest.raises(cleaning.TransactionError, match="AB1"):
        load.run(raw)
    assert load.loaded_files().isEmpty()


def test_unreadable_dates_are_counted(spark):
    df = spark.createDataFrame([("a", "31.12.2023 14:05"), ("a", "31.02.2024 10:00"), ("b", None), ("b", "1 Dec 2023 9:05")], "seller string, day string")
    got = cleaning.unreadable_dates(df, "day", ["seller"], ("d.M.yyyy H:mm", "d MMM yyyy H:mm"))
    assert {tuple(r) for r in got.collect()} == {("a", 2, 1), ("b", 2, 1)}
