-- Size, share and CLV of the risk pool (At Risk plus Hibernating).
SELECT count(*) FILTER (WHERE segment IN ('At Risk', 'Hibernating')) AS customers,
       100.0 * count(*) FILTER (WHERE segment IN ('At Risk', 'Hibernating')) / greatest(count(*), 1) AS share_pct,
       coalesce(CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4)))
                     FILTER (WHERE segment IN ('At Risk', 'Hibernating')) AS DOUBLE), 0.0) AS total_clv
FROM customers
