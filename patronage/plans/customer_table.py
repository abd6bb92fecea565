"""The customer table: clean lines -> one scored, segmented row per customer.

Plan: scan -> project/filter -> whole-row de-duplication shuffle ->
per-customer aggregate (map-side combined) -> checkpoint -> one small
aggregate (customers, highest frequency, latest purchase) -> one bucketed
ranking pass for recency, frequency and spend -> CASE for the segment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.customers import (
    AGGREGATES, CADENCE_AGGREGATES, DEFAULT_HORIZON_MONTHS, DEFAULT_MARGIN, add_clv, purchase_aggregates, purchase_cadence, rfm_base,
)
from patronage.operators.scoring import DEFAULT_BINS, score_customers
from patronage.session import ensure_checkpoint_dir

# Tables with one row per group are broadcast up to this many rows.
BROADCAST_GROUPS = 100_000

CUSTOMER_COLUMNS = (
    "customer_id", "recency", "frequency", "monetary", "first_purchase", "last_purchase",
    "num_items", "num_products", "country", "tenure", "avg_order_value",
    "inter_purchase_days", "p_alive", "predicted_clv", "predicted_profit", "historical_value",
    "health_score", "r_score", "f_score", "m_score", "rfm_score", "segment",
)


def customer_features(clean_lines: DataFrame, snapshot=None, wanted: Sequence[str] = CADENCE_AGGREGATES) -> DataFrame:
    """Recency, cadence and the ``wanted`` aggregates per customer, checkpointed (they are reused many times)."""
    return _features_and_totals(clean_lines, snapshot, wanted)[0]


def _features_and_totals(clean_lines: DataFrame, snapshot=None, wanted: Sequence[str] = AGGREGATES):
    """Features plus (customers, highest frequency), from one pass over the checkpointed aggregate."""
    ensure_checkpoint_dir(clean_lines.sparkSession)
    agg = purchase_aggregates(clean_lines, wanted).checkpoint(eager=True)
    totals = agg.agg(F.count(F.lit(1)).alias("n"), F.max("frequency").alias("max_frequency"),
                     F.max("last_purchase").alias("latest")).first()
    if snapshot is None and totals["latest"] is not None:
        snapshot = totals["latest"] + dt.timedelta(days=1)
    features = purchase_cadence(rfm_base(clean_lines, snapshot, aggregates=agg))
    return features, totals["n"], totals["max_frequency"]


def build_customer_table(clean_lines: DataFrame, snapshot=None, margin: float = DEFAULT_MARGIN,
                         horizon_months: int = DEFAULT_HORIZON_MONTHS,
                         bins: int = DEFAULT_BINS) -> DataFrame:
    """Clean transaction lines -> the scored, segmented customer table.

    The customer count, highest frequency and latest purchase come from one
    small aggregate over the written per-customer table and enter the plan
    as constants.
    """
    features, n, max_frequency = _features_and_totals(clean_lines, snapshot)
    valued = add_clv(features, margin, horizon_months, max_frequency=max_frequency)
    scored = score_customers(valued, bins, n=n)
    return scored.select(*CUSTOMER_COLUMNS)


def build_customer_tables(clean_lines: DataFrame, by: str) -> DataFrame:
    """A customer table for every value of ``by`` (a shop, a brand), each as if the others did not exist.

    Snapshot, highest frequency, ranks and scores come from the group alone; a
    customer of two groups has a row in each. Lines without a value form one
    group. All groups are worked out together, so their number does not matter.
    """
    ensure_checkpoint_dir(clean_lines.sparkSession)
    # Structs compare equal where their fields are null, so that group takes part in joins like any other.
    keyed = clean_lines.withColumn("customer_id", F.struct(F.struct(F.col(by).alias("name")).alias("group"), F.col("customer_id").alias("id")))
    agg = purchase_aggregates(keyed).checkpoint()
    groups = agg.groupBy(F.col("customer_id.group").alias("_group")).agg(
        F.max("frequency").alias("_most"), (F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("_snapshot")).checkpoint()
    if groups.count() <= BROADCAST_GROUPS:  # keeps the customers of a large group where they are
        groups = F.broadcast(groups)
    dated = agg.join(groups, F.col("customer_id.group") == F.col("_group"))
    features = purchase_cadence(rfm_base(keyed, F.col("_snapshot"), aggregates=dated)) \
        .withColumn("_group", F.col("customer_id.group")).withColumn("customer_id", F.col("customer_id.id"))
    valued = add_clv(features.join(groups, "_group"), max_frequency=F.col("_most"))
    return score_customers(valued, within=["_group"]).select(F.col("_group.name").alias(by), *CUSTOMER_COLUMNS)
