"""Per-customer purchase features: RFM, cadence, survival and lifetime value.

The per-customer aggregate is one hash-based ``groupBy``; distinct invoices and
products are combined on the map side, so a customer with a large share of
all lines is spread over tasks. Countries are counted beside it. Global figures (snapshot,
highest frequency, median gap) are scalar subqueries, evaluated once and
inlined as constants: no cross join and no driver round trip.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import exact_sum, round_half_even
from patronage.functions.timecols import floor_days_between
from patronage.operators.ranking import exact_quantiles

DEFAULT_MARGIN = 0.25
DEFAULT_HORIZON_MONTHS = 12

AGGREGATES = ("frequency", "monetary", "first_purchase", "last_purchase", "num_items", "num_products", "country")
# What recency, cadence, survival and lifetime value are worked out from.
CADENCE_AGGREGATES = ("frequency", "monetary", "first_purchase", "last_purchase")


def modal_countries(lines: DataFrame) -> DataFrame:
    """customer_id and the most frequent non-null country of its lines (ties to the smallest value, else 'Unknown')."""
    counted = lines.groupBy("customer_id", "country").agg(F.count("country").alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("rank"), "country"))["country"]
    return counted.groupBy("customer_id").agg(F.coalesce(first, F.lit("Unknown")).alias("country"))


def purchase_aggregates(lines: DataFrame, wanted: Sequence[str] = AGGREGATES) -> DataFrame:
    """One row per customer: the ``wanted`` ones of frequency, monetary, first/last purchase, items, products, country.

    ``frequency`` counts distinct invoices (all lines without a number are one), ``num_products`` distinct
    non-null stock codes; for ``country`` see ``modal_countries``.
    """
    every = {
        "frequency": F.countDistinct("invoice_no") + F.max(F.col("invoice_no").isNull().cast("int")),
        "monetary": exact_sum("total_price"),
        "first_purchase": F.min("invoice_ts"),
        "last_purchase": F.max("invoice_ts"),
        "num_items": F.sum("quantity").cast("double"),
        "num_products": F.countDistinct("stock_code" if "stock_code" in lines.columns else "invoice_no"),
    }
    customers = lines.groupBy("customer_id").agg(*[c.alias(name) for name, c in every.items() if name in wanted])
    if "country" not in wanted:
        return customers
    if "country" not in lines.columns:
        return customers.withColumn("country", F.lit("Unknown"))
    return customers.join(modal_countries(lines), "customer_id")


def default_snapshot(customers: DataFrame) -> Column:
    """Latest purchase of any customer plus 24 hours, as a scalar subquery."""
    return customers.select(F.max("last_purchase")).scalar() + F.expr("INTERVAL 1 DAY")


def as_snapshot(snapshot: Column | str | dt.datetime | None, customers: DataFrame) -> Column:
    """Normalise a snapshot argument to a TIMESTAMP_NTZ column."""
    if snapshot is None:
        return default_snapshot(customers)
    if isinstance(snapshot, Column):
        return snapshot
    if isinstance(snapshot, dt.datetime):
        snapshot = snapshot.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(snapshot)))


def rfm_base(lines: DataFrame, snapshot=None, aggregates: DataFrame | None = None) -> DataFrame:
    """Recency, frequency, spend, first/last purchase, items and products per customer.

    Recency is whole days from the last purchase to the snapshot, rounded
    down. The snapshot defaults to the latest purchase plus 24 hours; a
    supplied snapshot does not filter out later lines.
    """
    agg = aggregates if aggregates is not None else purchase_aggregates(lines)
    snap = as_snapshot(snapshot, agg)
    return agg.select(
        "customer_id",
        floor_days_between(F.col("last_purchase"), snap).alias("recency"),
        *[c for c in AGGREGATES if c in agg.columns],
        floor_days_between(F.col("first_purchase"), snap).alias("_days_since_first"),
    )


def purchase_cadence(base: DataFrame) -> DataFrame:
    """Add tenure, avg_order_value and inter_purchase_days to an ``rfm_base`` frame.

    Tenure runs to the snapshot (not to the last purchase) and is at least
    one day; the gap is tenure / max(1, frequency - 1).
    """
    tenure = F.greatest(F.lit(1), F.col("_days_since_first")).cast("bigint")
    return (base.withColumn("tenure", tenure)
            .withColumn("avg_order_value",
                        F.col("monetary") / F.greatest(F.lit(1), F.col("frequency")))
            .withColumn("inter_purchase_days",
                        F.col("tenure") / F.greatest(F.lit(1), F.col("frequency") - 1))
            .drop("_days_since_first"))


def p_alive_expr(recency: Column, gap: Column) -> Column:
    """exp(-recency / (gap + 7)) clamped to [0.02, 0.99]; NULL in, NULL out."""
    raw = F.exp(-recency / (gap + F.lit(7.0)))
    return (F.when(raw.isNull(), F.lit(None))
            .when(raw < 0.02, F.lit(0.02))
            .when(raw > 0.99, F.lit(0.99))
            .otherwise(raw))


def add_clv(customers: DataFrame, margin: float = DEFAULT_MARGIN,
            horizon_months: int = DEFAULT_HORIZON_MONTHS,
            replace_zero_gap: bool = False,
            max_frequency: int | Column | None = None) -> DataFrame:
    """Add p_alive, predicted_clv, predicted_profit and historical_value.

    expected orders = min(365 / max(1, gap) x horizon / 12, 2 x the highest
    frequency of any customer); CLV = round2(avg order value x expected
    orders x p_alive); profit = round2(CLV x margin) from the rounded CLV.
    With ``replace_zero_gap`` a gap of 0 becomes the median gap (or 30 if
    that is 0), for customer tables whose gaps were computed elsewhere.
    ``max_frequency``, when the caller already knows it, saves a pass; as a
    column it may differ between groups of customers.
    """
    gap = F.col("inter_purchase_days")
    if replace_zero_gap:
        median = exact_quantiles(customers, "inter_purchase_days", "customer_id",
                                 {"median": 0.5}).scalar()
        fill = F.when(median == 0, F.lit(30.0)).otherwise(median)
        gap = F.when(gap == 0, fill).otherwise(gap)
    max_freq = (F.lit(max_frequency) if max_frequency is not None
                else customers.select(F.max("frequency")).scalar())
    p_alive = p_alive_expr(F.col("recency").cast("double"), gap)
    orders = F.least(F.lit(365.0) / F.greatest(F.lit(1.0), gap) * F.lit(horizon_months / 12.0),
                     (max_freq * 2).cast("double"))
    clv = round_half_even(F.col("avg_order_value") * orders * F.col("p_alive"), 2)
    return (customers.withColumn("p_alive", p_alive)
            .withColumn("predicted_clv", clv)
            .withColumn("predicted_profit",
                        round_half_even(F.col("predicted_clv") * F.lit(float(margin)), 2))
            .withColumn("historical_value", round_half_even(F.col("monetary"), 2)))
