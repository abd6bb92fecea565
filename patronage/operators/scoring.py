"""Health score, equal-count RFM scores and rule-based segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.numeric import round_half_even
from patronage.operators.ranking import rank_columns

DEFAULT_BINS = 5

# Segment names produced by the RFM rules.
SEGMENTS = ("Champions", "Loyal Customers", "Potential Loyalists", "New Customers",
            "At Risk", "Hibernating", "Other")
RISK_SEGMENTS = ("At Risk", "Hibernating")


def add_rank_columns(customers: DataFrame, measures=("recency", "frequency", "monetary"),
                     key: str = "customer_id", n: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Row number and average rank per measure (``{m}_row``, ``{m}_avg_rank``), all in one pass."""
    return rank_columns(customers, measures, key, n, within=within)


def bucket_expr(row: Column, n: Column, bins: int = DEFAULT_BINS) -> Column:
    """Equal-count bucket of a 1-based row number among n rows.

    max(1, ceil(bins (i - 1) / (n - 1))) in integer arithmetic; a lone row
    gets the middle bucket.
    """
    middle = F.lit((bins + 1) // 2)
    numer = F.lit(bins) * (row - 1) + n - 2
    q = F.floor(numer / (n - 1))
    return F.when(n <= 1, middle).otherwise(F.greatest(F.lit(1), q)).cast("int")


def health_expr(n: Column, p_alive: Column | None = None) -> Column:
    """round1(100 (0.30 (1 - pct R) + 0.25 pct F + 0.25 pct M + 0.20 p_alive)); pct = avg rank / n."""
    pr = F.col("recency_avg_rank") / n
    pf = F.col("frequency_avg_rank") / n
    pm = F.col("monetary_avg_rank") / n
    pa = p_alive if p_alive is not None else F.lit(0.5)
    raw = F.lit(100.0) * (F.lit(0.30) * (F.lit(1.0) - pr) + F.lit(0.25) * pf
                          + F.lit(0.25) * pm + F.lit(0.20) * pa)
    return round_half_even(raw, 1)


def segment_expr(r: Column, f: Column, m: Column, frequency: Column) -> Column:
    """Segment name from the scores: the rules use r_score and f_score + m_score."""
    fm = f + m
    hi_r = r >= 4
    mid_r = r == 3
    return (F.when(hi_r & (fm >= 8), "Champions")
            .when(hi_r & (fm >= 6), "Loyal Customers")
            .when(hi_r & (fm == 5), "Potential Loyalists")
            .when(hi_r & (frequency <= 2), "New Customers")
            .when(hi_r, "Potential Loyalists")
            .when(mid_r & (fm >= 6), "Loyal Customers")
            .when(mid_r & (fm >= 4), "Potential Loyalists")
            .when(mid_r, "Other")
            .when(fm >= 6, "At Risk")
            .when(fm == 5, "Other")
            .otherwise("Hibernating"))


def score_customers(customers: DataFrame, bins: int = DEFAULT_BINS, n: int | None = None,
                    within: Sequence[str] = ()) -> DataFrame:
    """Add health_score, r/f/m scores, rfm_score and segment to a customer frame with p_alive.

    ``n``, the number of customers when the caller already knows it, saves a pass.
    With ``within``, customers are scored among those that share these columns.
    """
    n_rows = customers.count() if n is None else n
    ranked = add_rank_columns(customers, n=n_rows, within=within)
    n = F.lit(n_rows)
    if within:
        ranked = ranked.join(customers.groupBy(*within).agg(F.count("*").alias("_group_row")), [*within])
        n = F.col("_group_row")
    p_alive = F.col("p_alive") if "p_alive" in customers.columns else None
    r = F.lit(bins + 1) - bucket_expr(F.col("recency_row"), n, bins)
    out = (ranked
           .withColumn("health_score", health_expr(n, p_alive))
           .withColumn("r_score", r.cast("int"))
           .withColumn("f_score", bucket_expr(F.col("frequency_row"), n, bins))
           .withColumn("m_score", bucket_expr(F.col("monetary_row"), n, bins)))
    out = (out.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
           .withColumn("segment", segment_expr(F.col("r_score"), F.col("f_score"),
                                               F.col("m_score"), F.col("frequency"))))
    helpers = [c for c in out.columns if c.endswith("_row") or c.endswith("_avg_rank")]
    return out.drop(*helpers)
