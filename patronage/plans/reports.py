"""Composite reports: the management report and the advanced analytics run.

Both build the customer table once, write it, and derive every section from
the written copy. Sections are returned as one long table with the columns
section, item, metric, value (numbers) and text (words), so a report of any
shape travels as one DataFrame; each section is small (one row per segment,
model, k or component), while the work behind it is distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators import campaigns, explain, isolation, outlier_reports, quality, segments, selection
from patronage.operators import timeline
from patronage.operators.scaling import RFM_SCALED, scaled_features
from patronage.plans.customer_table import build_customer_table
from patronage.plans.jobs import clean_transactions, customer_table, materialise
from patronage.sources import tables


def long_rows(df: DataFrame, section: str, item: str | None = None) -> DataFrame:
    """Melt a small result into (section, item, metric, value, text), in one pass over ``df``."""

    def cell(field: T.StructField) -> Column:
        numeric = isinstance(field.dataType, (T.NumericType, T.BooleanType))
        return F.struct(F.lit(field.name).alias("metric"),
                        (F.col(field.name) if numeric else F.lit(None)).cast("double").alias("value"),
                        (F.lit(None) if numeric else F.col(field.name)).cast("string").alias("text"))

    cells = F.array(*[cell(f) for f in df.schema.fields if f.name != item])
    item_col = F.col(item).cast("string") if item else F.lit("all")
    return df.select(F.lit(section).alias("section"), item_col.alias("item"), F.inline(cells))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def management_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs, per-segment value, risk exposure, marketing playbook, campaign priorities and summary."""
    customers = customer_table(spark, data_dir)
    rules = tables.playbook_rules(spark, data_dir)
    sections = [
        long_rows(segments.kpi_overview(customers), "kpis"),
        long_rows(segments.segment_value_report(customers), "segment_value", "segment"),
        long_rows(segments.churn_exposure(customers), "risk_exposure"),
        long_rows(segments.executive_metrics(customers), "executive_metrics"),
        long_rows(campaigns.marketing_playbook(customers, rules), "playbook", "segment"),
        long_rows(campaigns.priority_actions(customers), "priority_actions", "segment"),
        long_rows(segments.executive_summary(customers), "summary"),
    ]
    return materialise(_union(sections), "management-report")


def advanced_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model comparison, outliers, importance, data quality, k sweep, PCA, cohorts and findings."""
    lines = clean_transactions(spark, data_dir)
    customers = materialise(build_customer_table(lines), "customer_table")
    features = materialise(scaled_features(customers, keep=("segment",)), "scaled_features")
    comparison = selection.model_comparison(features)
    flags = isolation.outlier_flags(features, "customer_id", RFM_SCALED)
    importance = explain.feature_importance(customers)
    profile = quality.raw_profile(tables.invoice_lines(spark, data_dir))
    comps = explain.principal_components(features, ("z_recency", "z_frequency", "z_monetary",
                                                    "z_clv", "z_health"))
    best = comparison.where("best").first()["model"]
    top = [r["feature"] for r in importance.orderBy("position").limit(2).collect()]
    findings = spark.createDataFrame(
        [(best, ", ".join(top), f"{best} separates the customer groups best (highest silhouette).",
          f"The strongest drivers of the segments are {', '.join(top)}.")],
        "best_model string, top_features string, model_finding string, feature_finding string")
    sections = [
        long_rows(comparison, "model_comparison", "model"),
        long_rows(outlier_reports.outlier_summary(customers, flags), "outliers"),
        long_rows(outlier_reports.top_outliers(customers, flags, k=6), "top_outliers", "position"),
        long_rows(importance, "feature_importance", "feature"),
        long_rows(quality.data_quality(profile, flags), "data_quality"),
        long_rows(selection.silhouette_over_k(features), "silhouette_over_k", "k"),
        long_rows(explain.explained_variance(spark, comps, 3), "pca_variance", "component"),
        long_rows(timeline.cohort_retention(lines), "cohort_retention", "cohort"),
        long_rows(segments.segment_means(customers), "segment_means", "segment"),
        long_rows(findings, "findings"),
    ]
    return materialise(_union(sections), "advanced-analytics")
