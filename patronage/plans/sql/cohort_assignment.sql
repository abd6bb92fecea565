-- Each clean line with its customer's first month and the months since.
WITH firsts AS (
    SELECT customer_id, CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS cohort_month
    FROM clean_lines GROUP BY customer_id
)
SELECT l.invoice_no, l.customer_id, l.invoice_ts, l.total_price, f.cohort_month,
       CAST(date_trunc('month', l.invoice_ts) AS DATE) AS order_month,
       CAST((year(l.invoice_ts) - year(f.cohort_month)) * 12
            + month(l.invoice_ts) - month(f.cohort_month) AS INTEGER) AS month_offset
FROM clean_lines l JOIN firsts f USING (customer_id)
