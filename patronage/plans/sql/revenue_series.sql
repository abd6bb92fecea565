-- Monthly revenue with empty months as zero (the export spans about two years).
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS lo,
           CAST(date_trunc('month', max(invoice_ts)) AS DATE) AS hi
    FROM clean_lines
), grid AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM bounds
), sums AS (
    SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS period,
           CAST(sum(CAST(total_price AS DECIMAL(18, 4))) AS DOUBLE) AS revenue
    FROM clean_lines GROUP BY 1
)
SELECT g.period, coalesce(s.revenue, 0.0) AS revenue FROM grid g LEFT JOIN sums s USING (period)
