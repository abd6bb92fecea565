-- Size, share, CLV and activity per segment, by total CLV descending.
WITH t AS (
    SELECT segment, count(*) AS customers,
           CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) AS total_clv,
           avg(recency) AS mean_recency, avg(frequency) AS mean_frequency
    FROM customers GROUP BY segment
)
SELECT segment, customers, 100.0 * customers / greatest(sum(customers) OVER (), 1) AS share_pct,
       total_clv / customers AS mean_clv, total_clv, mean_recency, mean_frequency,
       CAST(row_number() OVER (ORDER BY total_clv DESC, segment) AS INTEGER) AS position
FROM t
