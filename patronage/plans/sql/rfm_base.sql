-- Recency, frequency, spend, purchase dates, items and products per customer.
SELECT customer_id, recency, frequency, monetary, first_purchase, last_purchase, num_items, num_products
FROM customers
