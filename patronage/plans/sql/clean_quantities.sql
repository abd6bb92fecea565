-- Quantities as numbers, 1 when missing or unreadable.
SELECT invoice, stock_code, description,
       coalesce(CASE WHEN isfinite(try_cast(quantity AS DOUBLE)) THEN try_cast(quantity AS DOUBLE) END,
                1.0) AS quantity,
       invoice_date, unit_price, customer_id, country, source_file, received_at
FROM invoice_lines
