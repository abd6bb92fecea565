-- Extra revenue, cost, profit, ROI and retained customers per campaign plan.
WITH tot AS (
    SELECT CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) AS v,
           coalesce(CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4)))
                         FILTER (WHERE segment IN ('At Risk', 'Hibernating')) AS DOUBLE), 0.0) AS vr,
           count(*) FILTER (WHERE segment IN ('At Risk', 'Hibernating')) AS nr,
           count(*) AS n
    FROM customers
), p AS (
    SELECT plan_id, budget_pct / 100.0 AS b, discount_pct / 100.0 AS d,
           least(0.6, retention_pct / 100.0) AS kept, coalesce(margin, 0.25) AS m
    FROM campaign_plans
), calc AS (
    SELECT plan_id, kept, m, v, vr, nr, n, v * (0.6 * b + 0.8 * d) AS lift, b, d FROM p, tot
), money AS (
    SELECT *, lift + vr * kept AS revenue, 0.012 * v * b + 0.40 * lift * d + 0.10 * vr * kept AS spend FROM calc
)
SELECT plan_id, round_even(revenue * 100, 0) / 100 AS extra_revenue,
       round_even((spend + 1) * 100, 0) / 100 AS total_cost,
       round_even((revenue * m - spend) * 100, 0) / 100 AS profit,
       round_even((revenue * m - spend) / (spend + 1) * 100 * 10, 0) / 10 AS roi_pct,
       CAST(round_even(nr * kept, 0) AS BIGINT) AS retained_customers, n AS customers, nr AS risk_customers
FROM money
