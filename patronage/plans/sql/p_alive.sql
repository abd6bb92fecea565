-- Probability of still being active per customer.
SELECT customer_id, p_alive FROM customers
