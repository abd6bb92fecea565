-- Count, share, mean CLV and mean recency for every segment name of the playbook.
WITH t AS (
    SELECT segment, count(*) AS customers,
           CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_clv,
           avg(recency) AS mean_recency
    FROM customers GROUP BY segment
), n AS (SELECT greatest(count(*), 1) AS n FROM customers)
SELECT r.segment, coalesce(t.customers, 0) AS customers, 100.0 * coalesce(t.customers, 0) / n.n AS share_pct,
       t.mean_clv, t.mean_recency
FROM playbook_rules r LEFT JOIN t USING (segment) CROSS JOIN n
