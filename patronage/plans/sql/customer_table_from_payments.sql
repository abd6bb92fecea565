-- The scored customer table over app payments.
SELECT * FROM customers
