"""Looking back: how lifetime-value predictions turned out, and how customers move between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from patronage.functions.numeric import MONEY_SCALE, exact_sum
from patronage.functions.timecols import floor_days_between, month_start
from patronage.operators.ranking import rank_columns
from patronage.operators.scoring import DEFAULT_BINS, bucket_expr, segment_expr

NOT_YET = "none"


def actual_revenue(predicted: DataFrame, later_lines: DataFrame) -> DataFrame:
    """Customers with their predictions, what they spent afterwards and whether they came back."""
    spent = later_lines.groupBy("customer_id").agg(exact_sum("total_price").alias("actual_revenue"))
    return predicted.select("customer_id", "segment", "p_alive", "predicted_clv").join(spent, "customer_id", "left") \
        .withColumn("returned", F.col("actual_revenue").isNotNull()).fillna(0.0, ["actual_revenue"])


def prediction_quality(outcomes: DataFrame) -> DataFrame:
    """Per segment: predicted and actual revenue, mean error, mean survival probability and percent who came back."""
    return outcomes.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("predicted_clv").alias("predicted_clv"),
        F.sum("actual_revenue").alias("actual_revenue"),
        F.avg(F.abs(F.col("predicted_clv") - F.col("actual_revenue"))).alias("mean_abs_error"),
        F.avg("p_alive").alias("mean_p_alive"),
        (F.lit(100.0) * F.count_if("returned") / F.count("*")).alias("returned_pct"))


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Orders, spend and last purchase of every customer up to the end of each month that has lines.

    Months are counted per customer and then added up, so the lines are read
    once however many months there are. An order counts from its first line on.
    """
    months = [r["month"] for r in lines.select(month_start("invoice_ts").alias("month")).distinct().orderBy("month").collect()]
    orders = lines.groupBy("customer_id", "invoice_no").agg(month_start(F.min("invoice_ts")).alias("month")) \
        .groupBy("customer_id", "month").agg(F.count("*").alias("orders"))
    spent = lines.groupBy("customer_id", month_start("invoice_ts").alias("month")) \
        .agg(F.sum(F.col("total_price").cast(DecimalType(18, MONEY_SCALE))).alias("spent"), F.max("invoice_ts").alias("latest"))
    later = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: m >= F.col("first"))
    calendar = spent.groupBy("customer_id").agg(F.min("month").alias("first")).select("customer_id", F.explode(later).alias("month"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(spent, ["customer_id", "month"], "left").join(orders, ["customer_id", "month"], "left").select(
        "customer_id", "month",
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("spent").over(so_far).cast("double").alias("monetary"),
        floor_days_between(F.max("latest").over(so_far), F.add_months("month", 1).cast("timestamp_ntz")).alias("recency"))


def monthly_segments(totals: DataFrame) -> DataFrame:
    """Segment of every customer at each month's end, scored among those who had bought by then."""
    sizes = totals.groupBy("month").agg(F.count("*").alias("n"))
    ranked = rank_columns(totals, ["recency", "frequency", "monetary"], "customer_id", within=["month"]).join(F.broadcast(sizes), "month")
    r, f, m = (bucket_expr(F.col(f"{c}_row"), F.col("n")) for c in ("recency", "frequency", "monetary"))
    return ranked.select("customer_id", "month", segment_expr(F.lit(DEFAULT_BINS + 1) - r, f, m, F.col("frequency")).alias("segment"))


def segment_moves(segments: DataFrame) -> DataFrame:
    """Customers per month and pair of segments, with their share of those who left the same segment."""
    previous = F.lag("segment", 1, NOT_YET).over(Window.partitionBy("customer_id").orderBy("month"))
    moves = segments.withColumn("from_segment", previous) \
        .groupBy("month", "from_segment", F.col("segment").alias("to_segment")).agg(F.count("*").alias("customers"))
    origin = F.sum("customers").over(Window.partitionBy("month", "from_segment"))
    return moves.withColumn("share_pct", F.lit(100.0) * F.col("customers") / origin)
