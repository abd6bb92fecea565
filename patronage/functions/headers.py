"""Header normalisation and the canonical transaction column names.

Exports name the same thing in many ways ("Customer ID", "user_id",
"Price (EUR)"). Headers are normalised, looked up in an alias table, and
whatever is still unnamed is matched by ordered substring rules.
"""

from __future__ import annotations

import re

# Canonical transaction columns, in output order.
CANONICAL = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts",
    "unit_price", "total_price", "customer_id", "country",
)

# Known header aliases per canonical column, written in normalised form.
ALIASES = {
    "invoice_no": ["bill_no", "billno", "invoice", "invoice_no", "invoiceno", "order",
                   "order_id", "orderid", "ordernumber", "receipt", "transaction",
                   "transaction_id", "transactionid"],
    "stock_code": ["item_id", "itemcode", "itemid", "product_id", "productid", "sku",
                   "stock_code", "stockcode"],
    "description": ["description", "item", "itemname", "product", "product_name",
                    "productname"],
    "quantity": ["count", "qty", "quantity", "units", "units_sold", "unitssold"],
    "invoice_ts": ["date", "datetime", "invoicedate", "order_date", "orderdate",
                   "purchase_date", "purchasedate", "timestamp", "transactiondate",
                   "invoice_ts"],
    "unit_price": ["price", "price_per_unit", "priceperunit", "unit_price", "unitprice"],
    "customer_id": ["client", "client_id", "clientid", "cust_id", "custid", "customer",
                    "customer_id", "customerid", "user", "user_id", "userid"],
    "country": ["country", "market", "nation", "region"],
    "total_price": ["amount", "amount_paid", "amountpaid", "final_price", "finalprice",
                    "grand_total", "grandtotal", "line_total", "linetotal", "net_price",
                    "netprice", "order_value", "ordertotal", "ordervalue", "paidamount",
                    "purchase_amount", "purchaseamount", "revenue", "sales", "spend",
                    "subtotal", "total", "total_amount", "total_price", "totalamount",
                    "totalprice"],
}

ALIAS_LOOKUP = {alias: target for target, names in ALIASES.items() for alias in names}

# Ordered substring rules for headers no alias names: (any-of groups, target).
# A rule holds when every group has at least one substring in the header.
FUZZY_RULES = (
    ((("final", "net", "paid", "grand", "order"), ("price", "amount", "total", "value")),
     "total_price"),
    ((("amount", "total", "revenue", "sales", "spend"),), "total_price"),
    ((("custom", "client", "user", "buyer"),), "customer_id"),
    ((("date", "time"),), "invoice_ts"),
    ((("qty", "quant", "units"),), "quantity"),
    ((("price",),), "unit_price"),
    ((("invoice", "order", "transac", "bill", "receipt"),), "invoice_no"),
    ((("countr", "nation"),), "country"),
)

_PARENS = re.compile(r"\([^)]*\)")
_NON_WORD = re.compile(r"[^a-z0-9]+")


def normalise_header(name: str) -> str:
    """Trim, lower-case, drop parenthesised parts, collapse non [a-z0-9] runs to '_'."""
    s = str(name).strip().lower()
    s = _PARENS.sub("", s)
    s = _NON_WORD.sub("_", s)
    return s.strip("_")


def alias_target(name: str) -> str | None:
    """Canonical column a header names through the alias table, or None."""
    return ALIAS_LOOKUP.get(normalise_header(name))


def fuzzy_target(normalised: str, taken: set[str]) -> str | None:
    """First substring rule that holds and whose target is still free."""
    for groups, target in FUZZY_RULES:
        if target in taken:
            continue
        if all(any(s in normalised for s in group) for group in groups):
            return target
    return None


def plan_column_mapping(columns: list[str]) -> list[dict]:
    """Decide a canonical name for each source column, left to right.

    Returns one dict per column: position (from 1), source_column,
    normalised, alias_target, fuzzy_target and target (the name it gets).
    Aliases are resolved first; the leftmost column wins a contested
    alias target. Remaining columns go through the substring rules.
    """
    rows = []
    taken: set[str] = set()
    for pos, name in enumerate(columns, start=1):
        norm = normalise_header(name)
        alias = ALIAS_LOOKUP.get(norm)
        rows.append({"position": pos, "source_column": name, "normalised": norm,
                     "alias_target": alias, "fuzzy_target": None, "target": None})
        if alias is not None and alias not in taken:
            taken.add(alias)
            rows[-1]["target"] = alias
    for row in rows:
        if row["alias_target"] is not None:
            continue
        fuzzy = fuzzy_target(row["normalised"], taken)
        row["fuzzy_target"] = fuzzy
        if fuzzy is not None:
            taken.add(fuzzy)
            row["target"] = fuzzy
    return rows
