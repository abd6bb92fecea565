-- The seven-column customer file.
SELECT customer_id, recency, frequency, monetary, predicted_clv, health_score, segment FROM customers
