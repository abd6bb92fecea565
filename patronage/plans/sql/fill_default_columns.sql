-- Payments with the default country and stock code.
SELECT *, 'Unknown' AS country, 'ITEM' AS stock_code FROM app_payments
