-- Rule-based segment per customer.
SELECT customer_id, segment FROM customers
