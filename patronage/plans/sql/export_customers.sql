-- The customer table, as written and read back.
SELECT * FROM customers
