-- The four segments with the largest total CLV.
WITH t AS (
    SELECT segment, count(*) AS customers,
           CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) AS total_clv
    FROM customers GROUP BY segment
), tot AS (SELECT CASE WHEN sum(total_clv) = 0 THEN 1.0 ELSE sum(total_clv) END AS total FROM t),
ranked AS (
    SELECT segment, CAST(row_number() OVER (ORDER BY total_clv DESC, segment) AS INTEGER) AS position,
           customers, total_clv / customers AS mean_clv, 100.0 * total_clv / total AS clv_share_pct, total_clv
    FROM t, tot
)
SELECT * FROM ranked WHERE position <= 4
