"""CSV and workbook ingestion, CSV export, the incremental loader and the streams on small inputs."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from patronage.operators.cleaning import clean_lines_unchecked
from patronage.sources import sinks
from patronage.sources.tables import LINEAGE_COLUMNS
from patronage.streaming.incremental import IncrementalLoad

HEADER = ["InvoiceNo", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice", "Description"]
# Made-up lines for the test: an accent, a quoted delimiter and a doubled quote.
ROWS = [["1001", "17", "2024-01-02 10:00:00", "2", "1.50", "CRÈME JAR"],
        ["1002", "18", "2024-01-03 11:00:00", "1", "2.00", 'BOX, "LARGE"'],
        ["1003", "17", "2024-02-04 12:00:00", "3", "0.50", "TEA; CUP"]]


def _csv_bytes(delim: str, encoding: str, bom: bool) -> bytes:
    import csv
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=delim, lineterminator="\n")
    w.writerow(HEADER)
    w.writerows(ROWS)
    return (b"\xef\xbb\xbf" if bom else b"") + buf.getvalue().encode(encoding)


def _xlsx(rows) -> bytes:
    def cell(ref, v):
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)
                                                   if v is not None) + "</row>" for i, r in enumerate(rows))
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="b" sheetId="2" r:id="rId2"/><sheet name="a" sheetId="1" r:id="rId1"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                    '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                    '<row r="1"><c r="A1" t="inlineStr"><is><t>noise</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_csv_export_round_trip(spark, small_dir):
    from patronage.plans import jobs
    customers = jobs.customer_table(spark, small_dir)
    path = tempfile.mkdtemp(prefix="export-")
    back = sinks.export_customers(customers, path)
    assert back.count() == customers.count() and back.exceptAll(customers).count() == 0
    again = sinks.export_customers(customers, path)   # an earlier export of the same path is replaced
    assert again.count() == customers.count() and customers.exceptAll(again).count() == 0


def _raw(spark, rows):
    schema = ("invoice string, stock_code string, description string, quantity string, invoice_date string, "
              "unit_price string, customer_id string, country string, source_file string, "
              "received_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _line(inv, cust, day, qty, price, file, landed):
    return (inv, "A1", "MUG", qty, f"2024-01-{day:02d} 10:00:00", price, cust, "UK", file,
            dt.datetime(2024, 1, landed))


# Made-up export: f3 re-sends one line of f1 and carries one late invoice.
LINES = [_line("1", "10", 1, "2", "1.00", "f1", 2), _line("2", "11", 1, "1", "3.00", "f1", 2),
         _line("3", "10", 2, "5", "2.00", "f2", 3), _line("3", "10", 2, "5", "2.00", "f2", 3),
         _line("1", "10", 1, "2", "1.00", "f3", 20), _line("4", "12", 1, "1", "9.00", "f3", 20),
         _line("C5", "12", 2, "-1", "9.00", "f3", 20)]


def test_incremental_load_resumes_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="inc-")
    raw = _raw(spark, LINES)
    loader = IncrementalLoad(spark, root)
    assert loader.run(raw, max_files=1) == 1
    # A stop after merging f2 but before logging it: the next run merges f2 again.
    f2 = clean_lines_unchecked(raw.where("source_file = 'f2'"), drop_columns=LINEAGE_COLUMNS, id_type="bigint")
    loader.store.merge(f2)
    assert IncrementalLoad(spark, root).run_all(raw, files_per_run=1) == 2
    got = sorted((r["invoice_no"], r["total_price"]) for r in loader.lines().collect())
    assert got == [("1", 2.0), ("2", 3.0), ("3", 10.0), ("4", 9.0)]
    unnamed = raw.withColumn("source_file", F.lit(None).cast("string")).withColumn("invoice", F.concat(F.lit("9"), "invoice"))
    assert [loader.run(unnamed), loader.run(unnamed), loader.run(raw)] == [0, 0, 0]
    assert loader.lines().count() == 8 and loader.loaded_files().where("source_file is null").isEmpty()


def test_lines_without_a_file_name_are_loaded_whenever_they_arrive(spark, tmp_path):
    # Made-up exports: the second holds the first's unnamed line and a new one.
    first, second = (_raw(spark, [_line(str(i), "10", i, "1", "2.00", None, 2) for i in range(1, n)] + LINES[2:3]) for n in (2, 3))
    loader = IncrementalLoad(spark, str(tmp_path))
    assert [loader.run_all(raw, files_per_run=1) for raw in (first, second, second)] == [1, 0, 0]
    assert sorted(r["invoice_no"] for r in loader.lines().collect()) == ["1", "2", "3"]
