-- Revenue and active customers, last 30 days against the 30 before.
WITH t AS (SELECT max(invoice_ts) AS hi FROM clean_lines),
agg AS (
    SELECT coalesce(CAST(sum(CASE WHEN invoice_ts > hi - INTERVAL 30 DAY AND invoice_ts <= hi
                             THEN CAST(total_price AS DECIMAL(18, 4)) END) AS DOUBLE), 0.0) AS current_revenue,
           coalesce(CAST(sum(CASE WHEN invoice_ts > hi - INTERVAL 60 DAY AND invoice_ts <= hi - INTERVAL 30 DAY
                             THEN CAST(total_price AS DECIMAL(18, 4)) END) AS DOUBLE), 0.0) AS previous_revenue,
           count(DISTINCT CASE WHEN invoice_ts > hi - INTERVAL 30 DAY AND invoice_ts <= hi
                          THEN customer_id END) AS current_customers,
           count(DISTINCT CASE WHEN invoice_ts > hi - INTERVAL 60 DAY AND invoice_ts <= hi - INTERVAL 30 DAY
                          THEN customer_id END) AS previous_customers
    FROM clean_lines, t
)
SELECT current_revenue, previous_revenue, current_customers, previous_customers,
       CASE WHEN previous_revenue = 0 THEN NULL
            ELSE round_even((current_revenue - previous_revenue) / previous_revenue * 100 * 10, 0) / 10
       END AS revenue_delta_pct,
       CASE WHEN previous_customers = 0 THEN NULL
            ELSE round_even((current_customers - previous_customers) / previous_customers * 100 * 10, 0) / 10
       END AS customer_delta_pct
FROM agg
