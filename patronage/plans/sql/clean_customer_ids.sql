-- Lines with a customer; ids typed as bigint (every id in the export is numeric).
SELECT invoice, stock_code, description, quantity, invoice_date, unit_price,
       CAST(try_cast(trim(customer_id) AS DECIMAL(38, 6)) AS BIGINT) AS customer_id,
       country, source_file, received_at
FROM invoice_lines WHERE customer_id IS NOT NULL
