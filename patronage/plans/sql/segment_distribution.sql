-- Customers and share per segment, largest first.
WITH t AS (SELECT segment, count(*) AS customers FROM customers GROUP BY segment)
SELECT segment, customers, 100.0 * customers / sum(customers) OVER () AS share_pct,
       CAST(row_number() OVER (ORDER BY customers DESC, segment) AS INTEGER) AS position
FROM t
