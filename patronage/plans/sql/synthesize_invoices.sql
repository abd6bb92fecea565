-- Payments with one made-up invoice per customer and day.
SELECT payment_id, trim(user_id) AS customer_id, purchase_date, amount, channel,
       'ORD-' || trim(user_id) || '-' || strftime(purchase_date, '%Y%m%d') AS invoice_no
FROM app_payments WHERE user_id IS NOT NULL AND purchase_date IS NOT NULL
