-- Per segment present: customers, mean CLV and its marketing rule, in playbook order.
WITH t AS (
    SELECT segment, count(*) AS customers,
           round_even(CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) / count(*) * 100, 0) / 100
               AS mean_clv
    FROM customers GROUP BY segment
), other AS (SELECT * FROM playbook_rules WHERE segment = 'Other'),
last AS (SELECT max(position) + 1 AS p FROM playbook_rules)
SELECT t.segment, CAST(coalesce(r.position, last.p) AS INTEGER) AS position, t.customers, t.mean_clv,
       coalesce(r.who, other.who) AS who, coalesce(r.strategy, other.strategy) AS strategy,
       coalesce(r.channels, other.channels) AS channels, coalesce(r.priority, other.priority) AS priority
FROM t LEFT JOIN playbook_rules r USING (segment) CROSS JOIN other CROSS JOIN last
