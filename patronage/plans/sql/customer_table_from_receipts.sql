-- The scored customer table over till receipts.
SELECT * FROM customers
