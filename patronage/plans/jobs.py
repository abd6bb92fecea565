"""Table-level jobs: each reads the tables it needs from ``data_dir`` and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls. They wire
sources to operators with the defaults used for the retail exports:
invoice lines carry load metadata (source file, landing time) that is
ignored when comparing lines, payments have no invoice number, and till
receipts name their columns in their own way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import campaigns, cleaning, history, quality, rejects, segments, timeline
from patronage.operators.conform import alias_report, fuzzy_report
from patronage.operators.customers import AGGREGATES, add_clv, modal_countries
from patronage.operators.scoring import score_customers
from patronage.plans.customer_table import build_customer_table, build_customer_tables, customer_features
from patronage.session import work_path
from patronage.streaming.incremental import IncrementalLoad
from patronage.sources import delimited, sinks, tables
from patronage.sources.tables import LINEAGE_COLUMNS


# The one date layout of the invoice-line export.
INVOICE_TIMES = ("yyyy-MM-dd HH:mm:ss",)

# The web shop's headers and its one date layout, month first.
WEB_COLUMNS = {"sku": "stock_code", "item": "description", "order_id": "invoice_no", "client_id": "customer_id",
               "order_date": "invoice_ts", "units": "quantity", "amount_paid": "total_price", "market": "country"}
WEB_TIMES = ("M/d/yyyy H:mm",)

# The marketplace's headers, and the date layouts that its sellers use.
MARKET_COLUMNS = {"orderid": "invoice_no", "productid": "stock_code", "productname": "description", "qty": "quantity",
                  "orderdate": "invoice_ts", "linetotal": "total_price", "custid": "customer_id", "nation": "country"}
MARKET_TIMES = ("d.M.yyyy H:mm", "d/M/yyyy H:mm", "d MMM yyyy H:mm", "yyyy-MM-dd'T'HH:mm:ss")


# ---------------------------------------------------------------- clean lines

def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the invoice-line export (lazy; not written)."""
    raw = tables.invoice_lines(spark, data_dir)
    return cleaning.clean_transactions(raw, drop_columns=LINEAGE_COLUMNS, timestamp_formats=INVOICE_TIMES)


def clean_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of app payments: text user ids, one synthetic invoice per user and day."""
    raw = tables.app_payments(spark, data_dir)
    return cleaning.clean_transactions(raw, id_type="string")


def clean_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of till receipts (headers mapped by substring rules)."""
    raw = tables.pos_receipts(spark, data_dir)
    return cleaning.clean_transactions(raw)


def clean_web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the web shop's orders; a customer's lines without an order number count as one order."""
    return cleaning.clean_transactions(tables.web_orders(spark, data_dir), WEB_COLUMNS, timestamp_formats=WEB_TIMES)


def market_sales_lines(spark: SparkSession, folder: str, formats: Sequence[str] = MARKET_TIMES) -> DataFrame:
    """Clean lines of the marketplace sellers' CSV exports in ``folder``, written and read back.

    Also writes how many lines of each seller have a customer but no readable date.
    """
    raw = delimited.blank_to_null(delimited.read_delimited(spark, folder))
    materialise(cleaning.unreadable_dates(raw.where("custid IS NOT NULL"), "orderdate", ["seller"], formats), "market_unreadable_dates")
    lines = cleaning.clean_transactions(raw, MARKET_COLUMNS, timestamp_formats=formats)
    return materialise(lines.select("seller", *[c for c in lines.columns if c != "seller"]), "market_lines")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write to a fresh folder under the shared work folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoice lines, written as a table and read back."""
    return materialise(clean_invoice_lines(spark, data_dir), "clean_lines")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per export file and reason for which cleaning drops them; writes the dropped lines as they came."""
    judged = rejects.judged_lines(tables.invoice_lines(spark, data_dir), LINEAGE_COLUMNS, timestamp_formats=INVOICE_TIMES)
    dropped, kept = rejects.split_lines(judged, landed="received_at", file="source_file")
    return rejects.reasons_by_file(materialise(dropped, "rejected_lines"), kept, "source_file")


def clean_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with a customer; ids typed as bigint when all are whole numbers, else trimmed text."""
    return cleaning.clean_customer_ids(tables.invoice_lines(spark, data_dir))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose date parses, with the parsed ``invoice_ts``."""
    return cleaning.clean_timestamps(tables.invoice_lines(spark, data_dir), source="invoice_date", formats=INVOICE_TIMES)


def synthesize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """App payments with a made-up invoice per customer and day (the source has no invoice number)."""
    raw = tables.app_payments(spark, data_dir)
    renamed = raw.withColumnRenamed("user_id", "customer_id")
    kept = renamed.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
    typed = cleaning.clean_customer_ids(kept, id_type="string")
    return cleaning.synthesize_invoices(typed, ts="purchase_date")


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines without cancellation invoices (C or c prefix); sales are not netted off."""
    return cleaning.drop_cancellations(tables.invoice_lines(spark, data_dir), column="invoice")


def clean_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with quantities as numbers, 1 where missing or unreadable."""
    return cleaning.clean_quantities(tables.invoice_lines(spark, data_dir))


def derive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with unit price as a number and total = quantity x unit price."""
    return cleaning.derive_amounts(cleaning.clean_quantities(tables.invoice_lines(spark, data_dir)))


def keep_positive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of ``derive_amounts`` with positive quantity and total."""
    return cleaning.keep_positive_lines(derive_amounts(spark, data_dir))


def fill_default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """App payments with the default country and stock code they lack."""
    return cleaning.fill_default_columns(tables.app_payments(spark, data_dir))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw invoice lines over every column."""
    return cleaning.dedupe_lines(tables.invoice_lines(spark, data_dir))


def _export_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"invoice_lines": tables.invoice_lines(spark, data_dir),
            "app_payments": tables.app_payments(spark, data_dir),
            "pos_receipts": tables.pos_receipts(spark, data_dir)}


def conform_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised header and alias target of every column of the three exports."""
    return alias_report(spark, _export_tables(spark, data_dir))


def conform_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring-rule target of every export column that no alias names."""
    return fuzzy_report(spark, _export_tables(spark, data_dir))


# ------------------------------------------------------------- customer views

def customers_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored customer table over the invoice lines (lazy; not written)."""
    return build_customer_table(clean_invoice_lines(spark, data_dir))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: invoice lines -> one scored, segmented row per customer, written and read back."""
    return materialise(customers_from_lines(spark, data_dir), "customer_table")


def customer_table_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table over app payments (text ids, invoices made up per customer and day)."""
    return build_customer_table(clean_payment_lines(spark, data_dir))


def customer_table_from_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table over till receipts (loyalty card as customer)."""
    return build_customer_table(clean_receipt_lines(spark, data_dir))


def combined_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer table over the wholesale and web shop exports, written and read back."""
    rows = tables.invoice_lines(spark, data_dir).count() + tables.web_orders(spark, data_dir).count()
    lines = cleaning.combine_exports([clean_invoice_lines(spark, data_dir), clean_web_lines(spark, data_dir)], rows)
    return materialise(build_customer_table(lines), "combined_customers")


def score_partner_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a partner's customer table without any transaction lines; write it and its segment report."""
    valued = add_clv(tables.customer_metrics(spark, data_dir), replace_zero_gap=True)
    scored = materialise(score_customers(valued).select(
        "customer_id", "recency", "frequency", "monetary", "p_alive", "predicted_clv", "predicted_profit",
        "health_score", "r_score", "f_score", "m_score", "rfm_score", "segment"), "partner_customers")
    materialise(segments.segment_value_report(scored), "partner_segments")
    return scored


def clv_backtest(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Lifetime value as predicted ``days`` ago against what those customers then spent, per segment."""
    lines = clean_transactions(spark, data_dir)
    # As text, so that no time zone moves it.
    cutoff = F.lit(str(lines.agg(F.max("invoice_ts")).first()[0] - dt.timedelta(days=days))).cast("timestamp_ntz")
    predicted = build_customer_table(lines.where(F.col("invoice_ts") <= cutoff))
    outcomes = history.actual_revenue(predicted, lines.where(F.col("invoice_ts") > cutoff))
    return history.prediction_quality(materialise(outcomes, "clv_outcomes"))


def shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain's shops compared, each with its customers scored among themselves; writes every shop's customer table."""
    customers = build_customer_tables(clean_receipt_lines(spark, data_dir), by="store_code")
    written = sinks.write_lists(customers, work_path(spark, "shop_customers"), by="store_code", order="customer_id")
    return segments.compare_groups(written, "store_code")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who moved from each segment to each other one, month by month."""
    totals = materialise(history.monthly_totals(clean_transactions(spark, data_dir)), "monthly_totals")
    return history.segment_moves(history.monthly_segments(totals))


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, spend, purchase dates, items and products per customer."""
    feats = customer_features(clean_invoice_lines(spark, data_dir), wanted=AGGREGATES[:-1])
    return feats.select("customer_id", "recency", "frequency", "monetary", "first_purchase",
                        "last_purchase", "num_items", "num_products")


def modal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent country over their clean lines."""
    return modal_countries(clean_invoice_lines(spark, data_dir))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure, average order value and days between purchases per customer."""
    return customer_features(clean_invoice_lines(spark, data_dir)).select(
        "customer_id", "tenure", "avg_order_value", "inter_purchase_days")


def p_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each customer is still active."""
    return add_clv(customer_features(clean_invoice_lines(spark, data_dir))).select(
        "customer_id", "p_alive")


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted 12-month value and profit, and historical value, per customer."""
    return add_clv(customer_features(clean_invoice_lines(spark, data_dir))).select(
        "customer_id", "p_alive", "predicted_clv", "predicted_profit", "historical_value")


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score (0 to 100) per customer."""
    return customers_from_lines(spark, data_dir).select("customer_id", "health_score")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-count 1-to-5 recency, frequency and spend scores per customer."""
    return customers_from_lines(spark, data_dir).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_score")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based segment per customer."""
    return customers_from_lines(spark, data_dir).select("customer_id", "segment")


def clv_from_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV for a partner-supplied customer table; zero gaps take the median gap."""
    metrics = tables.customer_metrics(spark, data_dir)
    return add_clv(metrics, replace_zero_gap=True).select(
        "customer_id", "p_alive", "predicted_clv", "predicted_profit", "historical_value")


# Snapshot used by the as-of-date RFM view.
RFM_SNAPSHOT = dt.datetime(2024, 7, 1)


def rfm_at_snapshot(spark: SparkSession, data_dir: str, snapshot=RFM_SNAPSHOT) -> DataFrame:
    """Recency, frequency, spend and tenure as of ``snapshot``; later lines are kept."""
    feats = customer_features(clean_invoice_lines(spark, data_dir), snapshot)
    return feats.select("customer_id", "recency", "frequency", "monetary", "first_purchase",
                        "last_purchase", "tenure")


def customer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer map coordinates with log-scaled frequency and spend."""
    return segments.customer_map(customers_from_lines(spark, data_dir))


# --------------------------------------------------------------- time views
# Views that read the clean lines more than once (a global bound, then the
# grouped pass) read the written clean-line table, so the cleaning and its
# de-duplication shuffle run once.

def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean line with its customer's first-purchase month and the months since."""
    return timeline.cohort_assignment(clean_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of the latest seven monthly cohorts over their first seven months."""
    return timeline.cohort_retention(clean_transactions(spark, data_dir))


def first_month_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean month-one retention over the cohorts of the retention matrix."""
    return timeline.first_month_retention(cohort_retention(spark, data_dir))


def period_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and active customers: last 30 days against the 30 before."""
    return timeline.period_delta(clean_transactions(spark, data_dir))


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month (per week for short spans), empty periods as zero."""
    return timeline.revenue_series(clean_transactions(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and revenue with approximate distinct customers per month."""
    return timeline.approx_monthly_customers(clean_invoice_lines(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the clean lines."""
    return quality.dataset_summary(clean_invoice_lines(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells and repeated rows of the raw export."""
    return quality.raw_profile(tables.invoice_lines(spark, data_dir))


# ---------------------------------------------------------- segment reports

def _seg(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(customer_table(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


kpi_overview = _seg(segments.kpi_overview)
segment_distribution = _seg(segments.segment_distribution)
segment_profile = _seg(segments.segment_profile)
segment_value_report = _seg(segments.segment_value_report)
segment_means = _seg(segments.segment_means)
churn_exposure = _seg(segments.churn_exposure)
executive_metrics = _seg(segments.executive_metrics)
segment_insights = _seg(segments.segment_insights)
executive_summary = _seg(segments.executive_summary)
frequency_spend_lift = _seg(segments.frequency_spend_lift)
rfm_histograms = _seg(segments.rfm_histograms)
rfm_medians = _seg(segments.rfm_medians)
approx_rfm_medians = _seg(segments.approx_rfm_medians)
top_segments = _seg(segments.top_segments)
segment_leaders = _seg(segments.segment_leaders)
priority_actions = _seg(campaigns.priority_actions)


def segment_means_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment means rescaled per column to 0..1 across segments."""
    return segments.segment_means_scaled(segment_means(spark, data_dir))


def segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share, mean CLV and recency for every segment name of the playbook rules."""
    return segments.segment_lookup(customer_table(spark, data_dir),
                                   tables.playbook_rules(spark, data_dir))


def marketing_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment present: customers, mean CLV and its marketing rule, in playbook order."""
    return campaigns.marketing_playbook(customer_table(spark, data_dir),
                                        tables.playbook_rules(spark, data_dir))


def playbook_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per playbook row and marketing channel."""
    return campaigns.playbook_channels(marketing_playbook(spark, data_dir))


def campaign_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact lists: the customers to reach through each channel, most valuable first, written as one list per channel."""
    contacts = campaigns.campaign_contacts(customer_table(spark, data_dir), tables.playbook_rules(spark, data_dir))
    return sinks.write_lists(contacts, work_path(spark, "contact_lists"), by="channel", order="place")


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra revenue, cost, profit, ROI and retained customers per campaign plan."""
    return campaigns.campaign_roi(customer_table(spark, data_dir),
                                  tables.campaign_plans(spark, data_dir))



# ------------------------------------------------------------------ exports

def export_customers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the customer table as UTF-8 CSV with a header (replacing an earlier export); read it back."""
    target = path or work_path(spark, "customer-export")
    return sinks.export_customers(customer_table(spark, data_dir), target)


def export_rfm(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the seven-column customer file (id, R, F, M, CLV, health, segment); read it back."""
    target = path or work_path(spark, "rfm-export")
    return sinks.export_columns(customer_table(spark, data_dir), target)


# --------------------------------------------------------- incremental loads

def incremental_line_load(spark: SparkSession, data_dir: str, root: str | None = None,
                          files_per_run: int | None = None) -> DataFrame:
    """Load the export files that are new (``files_per_run`` at a time, else all at once) into the clean-line table."""
    loader = IncrementalLoad(spark, root or work_path(spark, "incremental-lines"))
    loader.run_all(tables.invoice_lines(spark, data_dir), files_per_run)
    return loader.lines()
