-- Tenure, average order value and purchase gap per customer.
SELECT customer_id, tenure, avg_order_value, inter_purchase_days FROM customers
