-- The segment with most predicted value, its CLV share and the risk pool's share.
WITH t AS (
    SELECT segment, CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) AS total_clv
    FROM customers GROUP BY segment
), tot AS (SELECT CASE WHEN sum(total_clv) = 0 THEN 1.0 ELSE sum(total_clv) END AS total FROM t)
SELECT arg_max(segment, total_clv) AS top_segment,
       100.0 * max(total_clv) / max(total) AS top_share_pct,
       100.0 * coalesce(sum(total_clv) FILTER (WHERE segment IN ('At Risk', 'Hibernating')), 0.0) / max(total)
           AS risk_share_pct
FROM t, tot
