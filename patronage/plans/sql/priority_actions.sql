-- Customers and total CLV for the three standing campaigns.
WITH actions(action_rank, segment) AS (
    VALUES (1, 'Champions'), (2, 'Loyal Customers'), (3, 'At Risk')
), t AS (
    SELECT segment, count(*) AS customers,
           CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) AS total_clv
    FROM customers GROUP BY segment
)
SELECT CAST(a.action_rank AS INTEGER) AS action_rank, a.segment, coalesce(t.customers, 0) AS customers,
       coalesce(t.total_clv, 0.0) AS total_clv
FROM actions a LEFT JOIN t USING (segment)
