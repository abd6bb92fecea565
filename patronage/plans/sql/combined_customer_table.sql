-- The scored customer table over the wholesale and web shop exports.
SELECT * FROM customers
