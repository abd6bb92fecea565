-- Unit price as a number and line total = quantity x unit price.
SELECT invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       source_file, received_at, quantity * unit_price AS total_price
FROM (
    SELECT invoice, stock_code, description,
           coalesce(CASE WHEN isfinite(try_cast(quantity AS DOUBLE))
                         THEN try_cast(quantity AS DOUBLE) END, 1.0) AS quantity,
           invoice_date,
           CASE WHEN isfinite(try_cast(unit_price AS DOUBLE)) THEN try_cast(unit_price AS DOUBLE) END
               AS unit_price,
           customer_id, country, source_file, received_at
    FROM invoice_lines)
