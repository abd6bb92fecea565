"""patronage: customer analytics on Spark.

The library turns retail transaction exports into one scored row per
customer (recency, frequency, spend, lifetime value, health, segment) and
builds the reports, cohort views, campaign economics and clustering
analyses that marketing and management teams read from that table.

Every operator takes and returns Spark DataFrames. The heavy lifting runs
as Spark SQL plans (scans, shuffles, aggregates, partitioned windows) or as
MLlib estimators; Python only runs inside tasks where an algorithm has no
Spark SQL form.
"""

__version__ = "0.1.0"
