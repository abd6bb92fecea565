"""Segment-level reports over the customer table.

Every report starts with a ``groupBy('segment')`` (map-side combined, so a
segment holding most customers costs one partial row per task) and ends
with at most one row per segment name. Windows used for shares and
positions therefore run over a handful of rows. Money is summed as
decimals so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numeric import exact_sum, round_half_even
from patronage.operators.ranking import exact_quantiles
from patronage.operators.scoring import RISK_SEGMENTS


def _whole() -> Window:
    """A window over all rows of a small (per-segment) frame."""
    return Window.partitionBy()


def _mean(col: str) -> Column:
    return exact_sum(col) / F.count(F.lit(1))


def _n(customers: DataFrame) -> Column:
    return customers.select(F.count(F.lit(1))).scalar()


def kpi_overview(customers: DataFrame) -> DataFrame:
    """Customers, revenue, total and mean CLV, Champions and At Risk counts, mean health, segments."""
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        exact_sum("monetary").alias("revenue"),
        exact_sum("predicted_clv").alias("total_clv"),
        _mean("predicted_clv").alias("mean_clv"),
        F.count_if(F.col("segment") == "Champions").alias("champions"),
        F.count_if(F.col("segment") == "At Risk").alias("at_risk"),
        _mean("health_score").alias("mean_health"),
        F.countDistinct("segment").alias("segments"),
    )


def segment_totals(customers: DataFrame) -> DataFrame:
    """Per segment: customers, CLV sum and the sums behind the per-segment means."""
    return customers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_sum("predicted_clv").alias("total_clv"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        _mean("monetary").alias("mean_monetary"),
        _mean("predicted_clv").alias("mean_clv"),
        _mean("health_score").alias("mean_health"),
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Customers and share of customers per segment; position 1 has the most."""
    t = segment_totals(customers)
    order = Window.orderBy(F.desc("customers"), "segment")
    return t.select(
        "segment", "customers",
        (F.lit(100.0) * F.col("customers") / F.sum("customers").over(_whole())).alias("share_pct"),
        F.row_number().over(order).cast("int").alias("position"))


def segment_profile(customers: DataFrame) -> DataFrame:
    """Size, share and mean R, F, M, CLV and health per segment, by mean CLV descending."""
    t = segment_totals(customers)
    order = Window.orderBy(F.desc("mean_clv"), "segment")
    return t.select(
        "segment", "customers",
        (F.lit(100.0) * F.col("customers") / F.sum("customers").over(_whole())).alias("share_pct"),
        "mean_recency", "mean_frequency", "mean_monetary", "mean_clv", "mean_health",
        F.row_number().over(order).cast("int").alias("position"))


def segment_value_report(customers: DataFrame) -> DataFrame:
    """Size, share, mean and total CLV, mean recency and frequency, by total CLV descending."""
    t = segment_totals(customers)
    order = Window.orderBy(F.desc("total_clv"), "segment")
    n = F.greatest(F.sum("customers").over(_whole()), F.lit(1))
    return t.select(
        "segment", "customers", (F.lit(100.0) * F.col("customers") / n).alias("share_pct"),
        "mean_clv", "total_clv", "mean_recency", "mean_frequency",
        F.row_number().over(order).cast("int").alias("position"))


def segment_means(customers: DataFrame) -> DataFrame:
    """Mean recency, frequency, spend, CLV and health per segment, to one decimal."""
    t = segment_totals(customers)
    return t.select(
        "segment",
        round_half_even("mean_recency", 1).alias("recency"),
        round_half_even("mean_frequency", 1).alias("frequency"),
        round_half_even("mean_monetary", 1).alias("monetary"),
        round_half_even("mean_clv", 1).alias("predicted_clv"),
        round_half_even("mean_health", 1).alias("health_score"))


def segment_means_scaled(means: DataFrame) -> DataFrame:
    """Rescale each column of ``segment_means`` to [0, 1) across segments: (x - min) / (max - min + 1e-9)."""
    cols = [c for c in means.columns if c != "segment"]
    return means.select("segment", *[
        ((F.col(c) - F.min(c).over(_whole())) / (F.max(c).over(_whole()) - F.min(c).over(_whole()) + F.lit(1e-9)))
        .alias(c) for c in cols])


def _risk(col: Column) -> Column:
    return col.isin(*RISK_SEGMENTS)


def churn_exposure(customers: DataFrame) -> DataFrame:
    """Size, share and CLV of the risk pool (At Risk plus Hibernating)."""
    in_pool = _risk(F.col("segment"))
    pool_clv = F.sum(F.when(in_pool, F.col("predicted_clv").cast("decimal(18,4)"))).cast("double")
    return customers.agg(
        F.count_if(in_pool).alias("customers"),
        (F.lit(100.0) * F.count_if(in_pool) / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("share_pct"),
        F.coalesce(pool_clv, F.lit(0.0)).alias("total_clv"))


def executive_metrics(customers: DataFrame) -> DataFrame:
    """Risk-pool CLV, Champions' share of CLV, mean CLV and mean health."""
    clv = F.col("predicted_clv").cast("decimal(18,4)")
    risk = F.coalesce(F.sum(F.when(_risk(F.col("segment")), clv)).cast("double"), F.lit(0.0))
    champ = F.coalesce(F.sum(F.when(F.col("segment") == "Champions", clv)).cast("double"), F.lit(0.0))
    total = exact_sum("predicted_clv")
    return customers.agg(
        risk.alias("risk_clv"),
        (F.lit(100.0) * champ / F.greatest(total, F.lit(1.0))).alias("champions_clv_pct"),
        _mean("predicted_clv").alias("mean_clv"),
        _mean("health_score").alias("mean_health"))


def segment_insights(customers: DataFrame) -> DataFrame:
    """Count, % of customers, mean CLV, % of total CLV and a sentence, per segment."""
    t = segment_totals(customers)
    total = F.sum("total_clv").over(_whole())
    total = F.when(total == 0, F.lit(1.0)).otherwise(total)
    out = t.select(
        "segment", "customers",
        (F.lit(100.0) * F.col("customers") / F.sum("customers").over(_whole())).alias("customer_pct"),
        "mean_clv", (F.lit(100.0) * F.col("total_clv") / total).alias("clv_share_pct"))
    sentence = F.format_string(
        "%s: %d customers (%d%% of the base), average predicted value %d, %d%% of total predicted value.",
        F.col("segment"), F.col("customers"),
        round_half_even("customer_pct").cast("bigint"), round_half_even("mean_clv").cast("bigint"),
        round_half_even("clv_share_pct").cast("bigint"))
    return out.withColumn("sentence", sentence)


def executive_summary(customers: DataFrame) -> DataFrame:
    """Segment with the most predicted value, its share of CLV and the risk pool's share."""
    t = segment_totals(customers)
    total = F.sum("total_clv")
    total = F.when(total == 0, F.lit(1.0)).otherwise(total)
    risk = F.coalesce(F.sum(F.when(_risk(F.col("segment")), F.col("total_clv"))), F.lit(0.0))
    return t.agg(
        F.max_by("segment", F.struct("total_clv", F.col("segment"))).alias("top_segment"),
        (F.lit(100.0) * F.max("total_clv") / total).alias("top_share_pct"),
        (F.lit(100.0) * risk / total).alias("risk_share_pct"))


def segment_lookup(customers: DataFrame, names: DataFrame) -> DataFrame:
    """Count, share, mean CLV and mean recency for each segment name in ``names``.

    ``names`` has a ``segment`` column (for example the playbook rules);
    names without customers get 0 and NULL means.
    """
    t = segment_totals(customers)
    n = F.greatest(_n(customers), F.lit(1))
    joined = names.select("segment").join(F.broadcast(t), "segment", "left")
    return joined.select(
        "segment",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        (F.lit(100.0) * F.coalesce(F.col("customers"), F.lit(0)) / n).alias("share_pct"),
        F.col("mean_clv"), F.col("mean_recency"))


def frequency_spend_lift(customers: DataFrame) -> DataFrame:
    """Mean spend of frequency >= Q3 over max(1, mean spend of frequency <= Q1)."""
    q = exact_quantiles(customers, "frequency", "customer_id", {"q1": 0.25, "q3": 0.75})
    q1, q3 = q.select("q1").scalar(), q.select("q3").scalar()
    f, m = F.col("frequency"), F.col("monetary")
    high = F.avg(F.when(f >= q3, m))
    low = F.avg(F.when(f <= q1, m))
    same = F.min(f) == F.max(f)
    return customers.agg(
        F.first(q1).alias("q1"), F.first(q3).alias("q3"),
        high.alias("high_mean"), low.alias("low_mean"),
        F.when(same, F.lit(None)).otherwise(high / F.greatest(low, F.lit(1.0))).alias("lift"))


def rfm_histograms(customers: DataFrame, bins: int = 30,
                   measures=("recency", "frequency", "monetary")) -> DataFrame:
    """Counts of customers in ``bins`` equal-width bins per measure; empty bins are 0."""
    long = customers.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("mv")).select("mv.*")
    stats = long.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    stats = stats.withColumn("width", width)
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1))
    counts = (long.join(F.broadcast(stats), "measure").withColumn("bin", b.cast("int"))
              .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("customers")))
    grid = stats.select("measure", "lo", "width", F.explode(F.sequence(
        F.lit(1), F.when(F.col("width") == 0, F.lit(1)).otherwise(F.lit(bins)))).alias("bin"))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")))


def rfm_medians(customers: DataFrame) -> DataFrame:
    """Exact median recency, frequency and spend (mean of the middle two for even counts)."""
    cols = {}
    for m in ("recency", "frequency", "monetary"):
        cols[m] = exact_quantiles(customers, m, "customer_id", {m: 0.5}).scalar()
    return customers.sparkSession.range(1).select(*[c.alias(m) for m, c in cols.items()])


def approx_rfm_medians(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians (rank error about 1 / accuracy of n) from mergeable sketches."""
    return customers.agg(*[
        F.percentile_approx(F.col(m).cast("double"), 0.5, accuracy).alias(m)
        for m in ("recency", "frequency", "monetary")])


def top_segments(customers: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` segments with the largest total CLV; ties by name."""
    ins = segment_insights(customers).drop("sentence")
    totals = segment_totals(customers).select("segment", "total_clv")
    order = Window.orderBy(F.desc("total_clv"), "segment")
    return (ins.join(F.broadcast(totals), "segment")
            .withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= k)
            .select("segment", "position", "customers", "mean_clv", "clv_share_pct", "total_clv"))


def segment_leaders(customers: DataFrame) -> DataFrame:
    """Segments with the most customers, highest mean spend and highest mean recency."""
    t = segment_totals(customers)

    def leader(measure: str, col: str) -> DataFrame:
        order = Window.orderBy(F.desc(col), "segment")
        return (t.select(F.lit(measure).alias("measure"), "segment",
                         F.col(col).cast("double").alias("value"),
                         F.row_number().over(order).alias("_r"))
                .where("_r = 1").drop("_r"))

    return (leader("most_customers", "customers")
            .unionByName(leader("highest_mean_monetary", "mean_monetary"))
            .unionByName(leader("highest_mean_recency", "mean_recency")))


def customer_map(customers: DataFrame) -> DataFrame:
    """Frequency, spend, recency, CLV and segment per customer, with log10 frequency and spend."""
    return customers.select(
        "customer_id", "frequency", "monetary", "recency", "predicted_clv", "segment",
        F.log10(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log10("monetary").alias("log_monetary"))


def compare_groups(customers: DataFrame, by: str) -> DataFrame:
    """Customers, revenue, value, health and value at risk per group ``by``, the most valuable group first.

    One row per group passes through the window that numbers them.
    """
    at_risk = F.col("segment").isin(*RISK_SEGMENTS)
    report = customers.groupBy(by).agg(
        F.count("*").alias("customers"), exact_sum("monetary").alias("revenue"), exact_sum("predicted_clv").alias("total_clv"),
        F.avg("health_score").alias("mean_health"), F.count_if(F.col("segment") == "Champions").alias("champions"),
        F.count_if(at_risk).alias("risk_customers"),
        exact_sum(F.when(at_risk, F.col("predicted_clv")).otherwise(0.0)).alias("risk_clv"))
    return report.withColumn("position", F.row_number().over(Window.orderBy(F.desc("total_clv"), by)))
