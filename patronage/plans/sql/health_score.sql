-- Health score per customer.
SELECT customer_id, health_score FROM customers
