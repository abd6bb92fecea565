"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("invoice_lines", "app_payments", "pos_receipts", "customer_metrics", "web_orders",
          "playbook_rules", "campaign_plans")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x)
                         for x in rec))
    return out


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel_tol: float = 1e-9) -> None:
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    got = spark_df.toPandas()
    a = sorted(rows_of(got, cols), key=repr)
    b = sorted(rows_of(duck_df, cols), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
