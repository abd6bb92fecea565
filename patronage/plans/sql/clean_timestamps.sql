-- Lines whose invoice date parses, with the parsed time.
SELECT * FROM (
    SELECT *, try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_ts FROM invoice_lines)
WHERE invoice_ts IS NOT NULL
