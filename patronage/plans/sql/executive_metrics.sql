-- Risk-pool CLV, Champions' CLV share, mean CLV and mean health.
SELECT coalesce(CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4)))
                     FILTER (WHERE segment IN ('At Risk', 'Hibernating')) AS DOUBLE), 0.0) AS risk_clv,
       100.0 * coalesce(CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4)))
                             FILTER (WHERE segment = 'Champions') AS DOUBLE), 0.0)
           / greatest(CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE), 1.0) AS champions_clv_pct,
       CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_clv,
       CAST(sum(CAST(health_score AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_health
FROM customers
