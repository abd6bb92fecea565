-- Clean lines of app payments: text ids, one made-up invoice per customer and day.
SELECT DISTINCT
       'ORD-' || trim(user_id) || '-' || strftime(purchase_date, '%Y%m%d') AS invoice_no,
       'ITEM' AS stock_code, 1.0 AS quantity, purchase_date AS invoice_ts,
       amount AS unit_price, amount AS total_price, trim(user_id) AS customer_id,
       'Unknown' AS country, payment_id, channel
FROM app_payments
WHERE user_id IS NOT NULL AND purchase_date IS NOT NULL AND isfinite(amount) AND amount > 0
