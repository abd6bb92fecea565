"""Marketing playbook, campaign priorities and campaign economics.

The playbook rules are a user-supplied table keyed by segment. Only the
per-segment aggregate (one row per segment name the scoring rules can
produce, so at most seven) is ever broadcast explicitly; joins against the
user's table are left to AQE, which broadcasts it only below the size
threshold it measures at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import exact_sum, round_half_even, strip_space
from patronage.operators.ranking import rank_columns
from patronage.operators.scoring import RISK_SEGMENTS

# The three standing campaigns, in priority order.
PRIORITY_SEGMENTS = ("Champions", "Loyal Customers", "At Risk")
CATCH_ALL_SEGMENT = "Other"
DEFAULT_MARGIN = 0.25


def _segment_clv(customers: DataFrame) -> DataFrame:
    return customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_sum("predicted_clv").alias("total_clv"))


def marketing_playbook(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Per segment present: customers, mean CLV (2 dp) and its rule, in playbook order.

    A segment missing from the rules takes the catch-all rule's text and
    sorts after every rule.
    """
    seg = _segment_clv(customers).withColumn(
        "mean_clv", round_half_even(F.col("total_clv") / F.col("customers"), 2))
    text = ["who", "strategy", "channels", "priority"]
    catch_all = rules.where(F.col("segment") == CATCH_ALL_SEGMENT)
    fallback = {c: catch_all.select(c).scalar() for c in text}
    last = rules.select(F.max("position")).scalar() + 1
    joined = seg.join(rules.select("segment", "position", *text), "segment", "left")
    return joined.select(
        "segment",
        F.coalesce(F.col("position"), last).cast("int").alias("position"),
        F.col("customers").cast("bigint").alias("customers"), "mean_clv",
        *[F.when(F.col("position").isNull(), fallback[c]).otherwise(F.col(c)).alias(c)
          for c in text],
    ).orderBy("position", "segment")


def playbook_channels(playbook: DataFrame) -> DataFrame:
    """One row per playbook row and channel, split at commas and trimmed."""
    return playbook.select(
        "segment", "position", "strategy",
        F.posexplode(F.split(F.col("channels"), ",")).alias("_pos", "_ch")).select(
        "segment", "position", "strategy",
        (F.col("_pos") + 1).cast("int").alias("channel_position"),
        strip_space("_ch").alias("channel"))


def campaign_contacts(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Whom to reach through each channel: one row per customer and channel of their segment's rule.

    Segments without a rule follow the catch-all rule. ``place`` orders a
    channel's customers by predicted value, highest first, then by id. Of rules
    that repeat a segment, the first by position counts.
    """
    named = F.array_distinct(F.transform(F.split("channels", ","), strip_space))
    named = F.filter(F.coalesce(named, F.array().cast("array<string>")), lambda c: c != "")
    rule = F.struct("position", "strategy", "priority", named.alias("channels"))
    first = rules.groupBy("segment").agg(F.min(rule).alias("rule"))
    catch_all = first.where(F.col("segment") == CATCH_ALL_SEGMENT).select("rule").scalar()
    reached = customers.select("customer_id", "segment", "predicted_clv").join(first, "segment", "left") \
        .withColumn("rule", F.coalesce("rule", catch_all)) \
        .select("customer_id", "segment", "predicted_clv", "rule.strategy", "rule.priority", F.explode("rule.channels").alias("channel"))
    # Ranks ascend, so the value is turned round.
    ranked = rank_columns(reached.withColumn("_worth", F.lit(0.0) - F.col("predicted_clv")), ["_worth"], "customer_id", within=["channel"])
    return ranked.select("channel", F.col("_worth_row").alias("place"), "customer_id", "segment", "predicted_clv", "strategy", "priority")


def priority_actions(customers: DataFrame) -> DataFrame:
    """Customers and total CLV for the three standing campaigns; empty segments show 0."""
    spark = customers.sparkSession
    actions = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(PRIORITY_SEGMENTS)], "action_rank int, segment string")
    seg = _segment_clv(customers)
    return (actions.join(F.broadcast(seg), "segment", "left")
            .select("action_rank", "segment",
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce(F.col("total_clv"), F.lit(0.0)).alias("total_clv"))
            .orderBy("action_rank"))


def campaign_roi(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Score campaign plans: extra revenue, cost, profit, ROI and retained customers.

    With V the total CLV and Vr, Nr the risk pool's CLV and size, for each
    plan (b, d, r = budget, discount, retention percentages / 100):
    lift = V (0.6 b + 0.8 d); kept = min(0.6, r);
    spend = 0.012 V b + 0.40 lift d + 0.10 Vr kept; revenue = lift + Vr kept;
    profit = revenue x margin - spend; cost = spend + 1; ROI = profit / cost.
    The customer-wide totals are scalar subqueries, so plans never join customers.
    """
    pool = F.col("segment").isin(*RISK_SEGMENTS)
    totals = customers.agg(
        exact_sum("predicted_clv").alias("v"),
        F.coalesce(F.sum(F.when(pool, F.col("predicted_clv").cast("decimal(18,4)"))).cast("double"),
                   F.lit(0.0)).alias("vr"),
        F.count_if(pool).alias("nr"),
        F.count(F.lit(1)).alias("n"))
    v, vr = totals.select("v").scalar(), totals.select("vr").scalar()
    nr, n = totals.select("nr").scalar(), totals.select("n").scalar()
    b = F.col("budget_pct") / 100.0
    d = F.col("discount_pct") / 100.0
    r = F.col("retention_pct") / 100.0
    m = F.coalesce(F.when(~F.isnan("margin"), F.col("margin")), F.lit(DEFAULT_MARGIN)) \
        if "margin" in plans.columns else F.lit(DEFAULT_MARGIN)
    lift = v * (F.lit(0.6) * b + F.lit(0.8) * d)
    kept = F.least(F.lit(0.6), F.lit(1.0) * r)
    spend = F.lit(0.012) * v * b + F.lit(0.40) * lift * d + F.lit(0.10) * vr * kept
    revenue = lift + vr * kept
    profit = revenue * m - spend
    return plans.select(
        F.col("plan_id").cast("bigint").alias("plan_id"),
        round_half_even(revenue, 2).alias("extra_revenue"),
        round_half_even(spend + 1.0, 2).alias("total_cost"),
        round_half_even(profit, 2).alias("profit"),
        round_half_even(profit / (spend + 1.0) * 100.0, 1).alias("roi_pct"),
        round_half_even(nr * kept).cast("bigint").alias("retained_customers"),
        n.cast("bigint").alias("customers"),
        nr.cast("bigint").alias("risk_customers"))

