"""Conform, validate and clean transaction lines.

``clean_transactions`` chains the steps below in a fixed order. Every step
works row by row, so Spark fuses them into one scan stage that reads each text
field once (see ``computed_once``); the only shuffle is the final whole-row de-duplication, which hashes on
all columns and therefore stays balanced even when one customer owns a
large share of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.headers import CANONICAL
from patronage.functions.numeric import finite_or_null, parse_number, strip_space
from patronage.functions.rows import computed_once, equal_rows_together
from patronage.operators.conform import conform_columns

# Date-time layouts tried in order when invoice dates arrive as text.
DEFAULT_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd",
                             "M/d/yyyy H:mm", "M/d/yyyy H:mm:ss", "M/d/yyyy")
# Texts of the usual layout, which a cast reads much faster than a pattern does.
_USUAL_FORMAT, _USUAL_TIME = "yyyy-MM-dd HH:mm:ss", r"^[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Ids read as numbers go through a wide decimal so '17.0' and ' 17 ' both become 17.
_ID_DECIMAL = T.DecimalType(38, 6)
_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


class TransactionError(ValueError):
    """A transaction table that cannot be turned into clean lines."""


def missing_column_error(columns: Sequence[str]) -> str | None:
    """First failing column check on conformed names, or None when all pass."""
    cols = set(columns)
    if "customer_id" not in cols:
        return "no customer column"
    if "invoice_ts" not in cols:
        return "no date column"
    if "total_price" not in cols and not {"quantity", "unit_price"} <= cols:
        return "no amount column"
    return None


def validate_columns(df: DataFrame) -> None:
    """Raise TransactionError if a conformed table lacks customer, date or amount."""
    err = missing_column_error(df.columns)
    if err:
        raise TransactionError(f"{err}: need a customer, a date and a total "
                               f"(or quantity and unit price); got {df.columns}")


def _numeric_id(c: Column) -> Column:
    # The cast skips white space itself.
    return c.cast("string").try_cast(_ID_DECIMAL)


def _is_integral_id(c: Column) -> Column:
    num = _numeric_id(c)
    return (num.isNotNull() & (num == F.floor(num))
            & (num >= F.lit(_LONG_MIN)) & (num <= F.lit(_LONG_MAX)))


def customer_ids_are_numeric(df: DataFrame, column: str = "customer_id") -> bool:
    """True when every non-null id, trimmed, is a whole number that fits a bigint.

    Reads only the id column. Integer-typed columns need no scan.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return True
    ok = (df.where(F.col(column).isNotNull())
          .select(F.coalesce(F.bool_and(_is_integral_id(F.col(column))), F.lit(True)))
          .first()[0])
    return bool(ok)


def text_id(column: str = "customer_id") -> Column:
    """The id as text if it is not a whole number, else NULL."""
    return F.when(~F.coalesce(_is_integral_id(F.col(column)), F.lit(False)), F.col(column).cast("string"))


def refuse_text_id(found: str | None) -> None:
    """Raise TransactionError if a text id was found where whole numbers are stored."""
    if found is not None:
        raise TransactionError(f"customer id {found!r} is not a whole number; use id_type='string' for text ids")


def require_numeric_ids(df: DataFrame, column: str = "customer_id") -> None:
    """Raise TransactionError, naming an example, if a customer id is not a whole number."""
    bad = df.select(text_id(column).alias("id")).where("id IS NOT NULL").first()
    refuse_text_id(bad and bad[0])


def clean_customer_ids(df: DataFrame, column: str = "customer_id",
                       id_type: str | None = None) -> DataFrame:
    """Drop lines without a customer; type the id as bigint if all are numeric, else trimmed text.

    ``id_type`` ('bigint' or 'string') skips the one-column scan that
    decides the type.
    """
    kept = df.where(F.col(column).isNotNull())
    if id_type is None:
        id_type = "bigint" if customer_ids_are_numeric(kept, column) else "string"
    return kept.withColumn(column, typed_id(df, column, id_type))


def typed_id(df: DataFrame, column: str, id_type: str) -> Column:
    """The customer id as ``id_type``: a bigint, or text without white space around it."""
    c = F.col(column)
    if id_type != "bigint":
        return strip_space(c)
    return c.cast("bigint") if isinstance(df.schema[column].dataType, T.IntegralType) else _numeric_id(c).cast("bigint")


def parse_timestamp(c: Column, dtype: T.DataType,
                    formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> Column:
    """A TIMESTAMP_NTZ from text (first matching layout) or from a date/time column."""
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return c.cast("timestamp_ntz")
    text = c.cast("string")
    # The first call only tells whether the layout fits; the second reads wall-clock time, so
    # hours that the session's time zone skips in spring stay as written.
    parsed = [F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))
              for fmt in formats]
    parsed = [F.when(F.rlike(text, F.lit(_USUAL_TIME)), text.try_cast("timestamp_ntz")).otherwise(p) if fmt == _USUAL_FORMAT else p
              for fmt, p in zip(formats, parsed)]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def clean_timestamps(df: DataFrame, source: str = "invoice_ts", target: str = "invoice_ts",
                     formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> DataFrame:
    """Parse the invoice date into ``target`` and drop lines whose date does not parse.

    Impossible dates such as 2023-02-30 do not parse.
    """
    ts = parse_timestamp(F.col(source), df.schema[source].dataType, formats)
    return computed_once(df, {target: ts}).where(F.col(target).isNotNull())


def unreadable_dates(df: DataFrame, source: str, by: Sequence[str],
                     formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS) -> DataFrame:
    """Per group ``by``: lines, and those that ``clean_timestamps`` drops because their date fits no layout."""
    ts = parse_timestamp(F.col(source), df.schema[source].dataType, formats)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), F.count_if(ts.isNull()).alias("unreadable"))


def synthesize_invoices(df: DataFrame, customer: str = "customer_id",
                        ts: str = "invoice_ts", target: str = "invoice_no") -> DataFrame:
    """When there is no invoice column, one invoice per customer and day: ORD-<id>-<yyyyMMdd>."""
    if target in df.columns:
        return df
    return df.withColumn(target, F.concat(F.lit("ORD-"), F.col(customer).cast("string"),
                                          F.lit("-"), F.date_format(F.col(ts), "yyyyMMdd")))


def drop_cancellations(df: DataFrame, column: str = "invoice_no", prefix: str = "C") -> DataFrame:
    """Drop invoices starting with the cancellation prefix, any case; null invoices stay.

    The cancelled sale's original lines are not netted off.
    """
    if column not in df.columns:
        return df
    c = F.col(column).cast("string")
    return df.where(c.isNull() | ~F.upper(c).startswith(prefix.upper()))


def clean_quantities(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Quantity as a double; missing or unreadable quantities become 1."""
    if column not in df.columns:
        return df.withColumn(column, F.lit(1.0))
    return computed_once(df, {column: F.coalesce(_number(df, column), F.lit(1.0))})


def _number(df: DataFrame, column: str) -> Column:
    """A column as finite doubles: text is parsed, numbers are only converted."""
    if isinstance(df.schema[column].dataType, T.NumericType):
        return finite_or_null(F.col(column).cast("double"))
    return parse_number(column)


def derive_amounts(df: DataFrame) -> DataFrame:
    """Unit price and line total from the columns present.

    A total column wins, even where it is null; a missing unit price is
    then total / quantity, reading quantity 0 as 1. Without a total,
    total = quantity x unit price. Unreadable numbers become NULL.
    Expects ``clean_quantities`` to have run.
    """
    qty = F.col("quantity")
    if "total_price" in df.columns:
        given = [c for c in ("total_price", "unit_price") if c in df.columns]
        out = computed_once(df, {c: _number(df, c) for c in given})
        if "unit_price" in given:
            return out
        divisor = F.when(qty == 0, F.lit(1.0)).otherwise(qty)
        return out.withColumn("unit_price", F.col("total_price") / divisor)
    out = computed_once(df, {"unit_price": _number(df, "unit_price")})
    return out.withColumn("total_price", qty * F.col("unit_price"))


def keep_positive_lines(df: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and total > 0 (NULL, NaN and infinite ones fail)."""
    return df.where(is_positive("quantity") & is_positive("total_price"))


def is_positive(column: str) -> Column:
    """Whether a number is above zero and finite."""
    return (F.col(column) > 0) & (F.col(column) < F.lit(float("inf")))


def fill_default_columns(df: DataFrame) -> DataFrame:
    """Add country 'Unknown' and a stock code (the description, else 'ITEM') when absent."""
    out = df
    if "country" not in out.columns:
        out = out.withColumn("country", F.lit("Unknown"))
    if "stock_code" not in out.columns:
        code = F.col("description").cast("string") if "description" in out.columns else F.lit("ITEM")
        out = out.withColumn("stock_code", code)
    return out


def dedupe_lines(df: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per distinct row over every column; NULLs compare equal. ``rows``: the most that ``df`` can have, if known."""
    return equal_rows_together(df, rows).dropDuplicates()


def canonical_order(df: DataFrame) -> DataFrame:
    """Canonical columns first, in their standard order, then pass-through columns."""
    first = [c for c in CANONICAL if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def ensure_rows(df: DataFrame) -> DataFrame:
    """Raise TransactionError when the (pre-dedupe) clean lines are empty.

    Runs a short job that stops at the first surviving row.
    """
    if df.isEmpty():
        raise TransactionError("no valid rows: nothing survived cleaning")
    return df


def clean_lines_unchecked(df: DataFrame, mapping: dict[str, str] | None = None,
                          drop_columns: Sequence[str] = (), id_type: str | None = None,
                          timestamp_formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS,
                          cancel_prefix: str = "C") -> DataFrame:
    """Conform and clean, without the emptiness check or the de-duplication."""
    out = conform_columns(df, mapping)
    validate_columns(out)
    if drop_columns:
        out = out.drop(*drop_columns)
    out = clean_customer_ids(out, id_type=id_type)
    out = clean_timestamps(out, formats=timestamp_formats)
    out = synthesize_invoices(out)
    out = drop_cancellations(out, prefix=cancel_prefix)
    out = clean_quantities(out)
    out = derive_amounts(out)
    out = keep_positive_lines(out)
    out = fill_default_columns(out)
    return canonical_order(out)


def combine_exports(exports: Sequence[DataFrame], rows: int | None = None) -> DataFrame:
    """Clean lines of several exports as one table, on the canonical columns; lines equal on all of them appear once.

    ``rows``, the most that they can have together, saves counting them.
    """
    ids = {df.schema["customer_id"].dataType.simpleString() for df in exports}
    if len(ids) > 1:
        raise TransactionError("some exports name customers by number and others by text")
    columns = [c for c in CANONICAL if all(c in df.columns for df in exports)]
    return dedupe_lines(reduce(DataFrame.unionByName, [df.select(*columns) for df in exports]), rows)


def clean_transactions(df: DataFrame, mapping: dict[str, str] | None = None,
                       drop_columns: Sequence[str] = (), id_type: str | None = None,
                       timestamp_formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS,
                       cancel_prefix: str = "C", check_rows: bool = True) -> DataFrame:
    """Raw export -> typed, valid, de-duplicated transaction lines.

    Steps, in order: conform headers, check required columns, type the
    customer id, parse dates, synthesise invoices, drop cancellations,
    default quantities, derive amounts, keep positive lines, add default
    columns, and remove repeated rows. ``drop_columns`` removes load
    metadata (file names, landing times) so that a re-sent line counts once.
    """
    rows = None
    if check_rows:
        id_type, rows = _check_ids_and_rows(df, mapping, drop_columns, id_type, timestamp_formats, cancel_prefix)
    lines = clean_lines_unchecked(df, mapping, drop_columns, id_type,
                                  timestamp_formats, cancel_prefix)
    return dedupe_lines(lines, df.count() if rows is None else rows)


def _check_ids_and_rows(df: DataFrame, mapping, drop_columns, id_type, timestamp_formats,
                        cancel_prefix) -> tuple[str, int]:
    """Decide the id type, count the lines with a customer and check that some line survives, in a single job.

    All answers are one-row results (the id test is a global ``bool_and``,
    the survival test stops at the first surviving line), collected together.
    """
    conformed = conform_columns(df, mapping)
    validate_columns(conformed)
    dtype = conformed.schema["customer_id"].dataType
    if id_type is None and isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        id_type = "bigint"
    probe = clean_lines_unchecked(df, mapping, drop_columns, id_type or "string",
                                  timestamp_formats, cancel_prefix)
    survivor = probe.select(F.lit("rows").alias("check"), F.lit(True).alias("ok"), F.lit(1).cast("bigint").alias("lines")).limit(1)
    numeric = F.lit(True) if id_type else _is_integral_id(F.col("customer_id"))
    ids = conformed.where(F.col("customer_id").isNotNull()) \
        .agg(F.coalesce(F.bool_and(numeric), F.lit(True)).alias("ok"), F.count(F.lit(1)).alias("lines")) \
        .select(F.lit("ids").alias("check"), "ok", "lines")
    found = {r["check"]: r for r in ids.unionByName(survivor).collect()}
    if "rows" not in found:
        raise TransactionError("no valid rows: nothing survived cleaning")
    return id_type or ("bigint" if found["ids"]["ok"] else "string"), found["ids"]["lines"]


def validation_error(df: DataFrame, mapping: dict[str, str] | None = None,
                     drop_columns: Sequence[str] = ()) -> str | None:
    """The first failing check on a raw table, or None if it yields clean lines.

    Checks run in order: customer column, date column, amount column,
    and at least one valid row after cleaning.
    """
    conformed = conform_columns(df, mapping)
    err = missing_column_error(conformed.columns)
    if err:
        return err
    try:
        clean_transactions(df, mapping, drop_columns)
    except TransactionError:
        return "no valid rows"
    return None
