-- Distinct raw lines over all columns.
SELECT DISTINCT * FROM invoice_lines
