-- Mean month-one retention over the latest seven cohorts.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS order_month
    FROM clean_lines
), firsts AS (
    SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS size FROM firsts GROUP BY cohort_month
    ORDER BY cohort_month DESC LIMIT 7
), month_one AS (
    SELECT f.cohort_month, count(*) AS active
    FROM active a JOIN firsts f USING (customer_id)
    WHERE a.order_month = f.cohort_month + INTERVAL 1 MONTH
    GROUP BY f.cohort_month
)
SELECT avg(round_even(100.0 * coalesce(m.active, 0) / s.size, 0)) AS value
FROM sizes s LEFT JOIN month_one m USING (cohort_month)
