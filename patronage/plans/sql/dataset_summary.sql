-- One-row overview of the clean lines.
SELECT count(DISTINCT invoice_no) AS n_transactions, count(*) AS n_lines,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT country) AS n_countries,
       CAST(sum(CAST(total_price AS DECIMAL(18, 4))) AS DOUBLE) AS total_revenue,
       min(invoice_ts) AS date_min, max(invoice_ts) AS date_max
FROM clean_lines
