-- Per-customer map coordinates.
SELECT customer_id, frequency, monetary, recency, predicted_clv, segment,
       log10(frequency) AS log_frequency, log10(monetary) AS log_monetary
FROM customers
