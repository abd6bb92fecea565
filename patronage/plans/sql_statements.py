"""DuckDB statements that state what the table-level jobs return.

Each job with a SQL form has a ``sql/<job name>.sql`` file beside this
module. Files may read the raw tables by name and two derived relations:
``clean_lines`` (``sql/clean_lines.sql``) and ``customers``
(``sql/customer_table.sql`` over the clean lines). ``statement(name)``
returns a self-contained statement with those relations defined as common
table expressions. The statements serve as independent checks of the Spark
plans; they are not used to compute anything.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Statements of clean lines per source; the customer table is built over one of them.
LINE_STATEMENTS = ("clean_lines", "payment_lines", "receipt_lines", "combined_lines")
# Jobs whose clean lines come from a source other than the invoice-line export.
LINES_FOR = {"customer_table_from_payments": "payment_lines",
             "customer_table_from_receipts": "receipt_lines",
             "combined_customer_table": "combined_lines"}


def _read(name: str, directory: str = SQL_DIR) -> str:
    if not os.path.exists(os.path.join(directory, f"{name}.sql")):
        directory = SQL_DIR
    with open(os.path.join(directory, f"{name}.sql"), encoding="utf-8") as fh:
        lines = [ln for ln in fh.read().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available(directory: str = SQL_DIR) -> list[str]:
    """Job names that have a statement in ``directory``."""
    return sorted(f[:-4] for f in os.listdir(directory)
                  if f.endswith(".sql") and f[:-4] not in LINE_STATEMENTS)


def statement(name: str, directory: str = SQL_DIR) -> str:
    """The job's statement, with ``clean_lines`` and ``customers`` defined when used.

    Statements kept in another ``directory`` may use the same two relations.
    """
    body = _read(name, directory)
    if name in LINE_STATEMENTS:
        return body
    ctes = []
    if "clean_lines" in body or "customers" in body:
        ctes.append(f"clean_lines AS (\n{_read(LINES_FOR.get(name, 'clean_lines'))}\n)")
    if "customers" in body:
        ctes.append(f"customers AS (\n{_read('customer_table')}\n)")
    if not ctes:
        return body
    head = "WITH " + ",\n".join(ctes)
    if body[:5].upper() == "WITH ":
        return head + ",\n" + body[5:]
    return head + "\n" + body


def all_statements(directory: str = SQL_DIR) -> dict[str, str]:
    return {name: statement(name, directory) for name in available(directory)}
