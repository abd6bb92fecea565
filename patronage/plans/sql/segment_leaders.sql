-- Segments with the most customers, the highest mean spend and the highest mean recency.
WITH t AS (
    SELECT segment, count(*) AS customers,
           CAST(sum(CAST(monetary AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_monetary,
           avg(recency) AS mean_recency
    FROM customers GROUP BY segment
)
SELECT * FROM (
    SELECT 'most_customers' AS measure, segment, CAST(customers AS DOUBLE) AS value
    FROM t ORDER BY customers DESC, segment LIMIT 1)
UNION ALL SELECT * FROM (
    SELECT 'highest_mean_monetary', segment, mean_monetary FROM t ORDER BY mean_monetary DESC, segment LIMIT 1)
UNION ALL SELECT * FROM (
    SELECT 'highest_mean_recency', segment, mean_recency FROM t ORDER BY mean_recency DESC, segment LIMIT 1)
