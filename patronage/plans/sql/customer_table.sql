-- Scored, segmented customer table over a relation named clean_lines (DuckDB dialect).
WITH agg AS (
    SELECT customer_id,
           count(DISTINCT invoice_no) + max(CAST(invoice_no IS NULL AS INTEGER)) AS frequency,
           CAST(sum(CAST(total_price AS DECIMAL(18, 4))) AS DOUBLE) AS monetary,
           min(invoice_ts) AS first_purchase,
           max(invoice_ts) AS last_purchase,
           CAST(sum(quantity) AS DOUBLE) AS num_items,
           count(DISTINCT stock_code) AS num_products
    FROM clean_lines GROUP BY customer_id
), modal AS (
    SELECT customer_id, country FROM (
        SELECT customer_id, country,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) AS rn
        FROM clean_lines WHERE country IS NOT NULL GROUP BY customer_id, country)
    WHERE rn = 1
), snap AS (
    SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM agg
), base AS (
    SELECT a.customer_id,
           CAST(floor((epoch_us(s.snapshot) - epoch_us(a.last_purchase)) / 86400000000.0) AS BIGINT) AS recency,
           a.frequency, a.monetary, a.first_purchase, a.last_purchase, a.num_items, a.num_products,
           coalesce(m.country, 'Unknown') AS country,
           greatest(1, CAST(floor((epoch_us(s.snapshot) - epoch_us(a.first_purchase)) / 86400000000.0) AS BIGINT)) AS tenure
    FROM agg a CROSS JOIN snap s LEFT JOIN modal m USING (customer_id)
), cadence AS (
    SELECT *, monetary / greatest(1, frequency) AS avg_order_value,
           tenure / greatest(1, frequency - 1) AS inter_purchase_days
    FROM base
), alive AS (
    SELECT *, least(greatest(exp(-recency / (inter_purchase_days + 7.0)), 0.02), 0.99) AS p_alive
    FROM cadence
), valued AS (
    SELECT *,
           round_even(avg_order_value
                      * least(365.0 / greatest(1.0, inter_purchase_days) * 1.0,
                              CAST(2 * (SELECT max(frequency) FROM cadence) AS DOUBLE))
                      * p_alive * 100, 0) / 100 AS predicted_clv
    FROM alive
), ranked AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency, customer_id) AS r_row,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_row,
           row_number() OVER (ORDER BY monetary, customer_id) AS m_row,
           rank() OVER (ORDER BY recency) + (count(*) OVER (PARTITION BY recency) - 1) / 2.0 AS r_avg,
           rank() OVER (ORDER BY frequency) + (count(*) OVER (PARTITION BY frequency) - 1) / 2.0 AS f_avg,
           rank() OVER (ORDER BY monetary) + (count(*) OVER (PARTITION BY monetary) - 1) / 2.0 AS m_avg
    FROM valued
), scored AS (
    SELECT *,
           CAST(6 - CASE WHEN n <= 1 THEN 3 ELSE greatest(1, (5 * (r_row - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
           CAST(CASE WHEN n <= 1 THEN 3 ELSE greatest(1, (5 * (f_row - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
           CAST(CASE WHEN n <= 1 THEN 3 ELSE greatest(1, (5 * (m_row - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score,
           round_even(100.0 * (0.30 * (1.0 - r_avg / n) + 0.25 * (f_avg / n) + 0.25 * (m_avg / n)
                               + 0.20 * p_alive) * 10, 0) / 10 AS health_score
    FROM ranked
)
SELECT customer_id, recency, frequency, monetary, first_purchase, last_purchase, num_items,
       num_products, country, tenure, avg_order_value, inter_purchase_days, p_alive,
       predicted_clv, round_even(predicted_clv * 0.25 * 100, 0) / 100 AS predicted_profit,
       round_even(monetary * 100, 0) / 100 AS historical_value, health_score,
       r_score, f_score, m_score, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CASE
         WHEN r_score >= 4 AND f_score + m_score >= 8 THEN 'Champions'
         WHEN r_score >= 4 AND f_score + m_score >= 6 THEN 'Loyal Customers'
         WHEN r_score >= 4 AND f_score + m_score = 5 THEN 'Potential Loyalists'
         WHEN r_score >= 4 AND frequency <= 2 THEN 'New Customers'
         WHEN r_score >= 4 THEN 'Potential Loyalists'
         WHEN r_score = 3 AND f_score + m_score >= 6 THEN 'Loyal Customers'
         WHEN r_score = 3 AND f_score + m_score >= 4 THEN 'Potential Loyalists'
         WHEN r_score = 3 THEN 'Other'
         WHEN f_score + m_score >= 6 THEN 'At Risk'
         WHEN f_score + m_score = 5 THEN 'Other'
         ELSE 'Hibernating'
       END AS segment
FROM scored
