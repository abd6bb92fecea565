-- Size, share and feature means per segment, by mean CLV descending.
WITH t AS (
    SELECT segment, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
           CAST(sum(CAST(monetary AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_monetary,
           CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_clv,
           CAST(sum(CAST(health_score AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_health
    FROM customers GROUP BY segment
)
SELECT segment, customers, 100.0 * customers / sum(customers) OVER () AS share_pct,
       mean_recency, mean_frequency, mean_monetary, mean_clv, mean_health,
       CAST(row_number() OVER (ORDER BY mean_clv DESC, segment) AS INTEGER) AS position
FROM t
