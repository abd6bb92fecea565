-- Most frequent country per customer.
SELECT customer_id, country FROM customers
