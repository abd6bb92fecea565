-- Lines whose invoice is not a cancellation.
SELECT * FROM invoice_lines WHERE NOT upper(invoice) LIKE 'C%'
