-- Clean lines of the wholesale and web shop exports together (DuckDB dialect).
SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_ts,
       unit_price, quantity * unit_price AS total_price, customer_id, country
FROM (
    SELECT invoice AS invoice_no, stock_code, description,
           coalesce(CASE WHEN isfinite(try_cast(quantity AS DOUBLE))
                         THEN try_cast(quantity AS DOUBLE) END, 1.0) AS quantity,
           try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_ts,
           CASE WHEN isfinite(try_cast(unit_price AS DOUBLE))
                THEN try_cast(unit_price AS DOUBLE) END AS unit_price,
           CAST(try_cast(trim(customer_id) AS DECIMAL(38, 6)) AS BIGINT) AS customer_id,
           country
    FROM invoice_lines
    WHERE customer_id IS NOT NULL
) typed
WHERE invoice_ts IS NOT NULL
  AND NOT upper(invoice_no) LIKE 'C%'
  AND quantity > 0
  AND quantity * unit_price > 0
UNION
SELECT invoice_no, stock_code, description, quantity, invoice_ts,
       total_price / quantity AS unit_price, total_price, customer_id, country
FROM (
    SELECT order_id AS invoice_no, sku AS stock_code, item AS description,
           coalesce(CASE WHEN isfinite(try_cast(units AS DOUBLE)) THEN try_cast(units AS DOUBLE) END, 1.0) AS quantity,
           try_strptime(order_date, '%-m/%-d/%Y %-H:%M') AS invoice_ts,
           CASE WHEN isfinite(try_cast(amount_paid AS DOUBLE)) THEN try_cast(amount_paid AS DOUBLE) END AS total_price,
           CAST(try_cast(trim(client_id) AS DECIMAL(38, 6)) AS BIGINT) AS customer_id,
           market AS country
    FROM web_orders
    WHERE client_id IS NOT NULL
) typed
WHERE invoice_ts IS NOT NULL
  AND coalesce(NOT upper(invoice_no) LIKE 'C%', true)
  AND quantity > 0
  AND total_price > 0
