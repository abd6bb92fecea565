-- Lines per export file and the first reason for which cleaning drops them.
WITH parsed AS (
    SELECT *,
           try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS ts,
           coalesce(CASE WHEN isfinite(try_cast(quantity AS DOUBLE)) THEN try_cast(quantity AS DOUBLE) END, 1.0) AS qty,
           CASE WHEN isfinite(try_cast(unit_price AS DOUBLE)) THEN try_cast(unit_price AS DOUBLE) END AS price,
           CAST(try_cast(trim(customer_id) AS DECIMAL(38, 6)) AS BIGINT) AS customer
    FROM invoice_lines
), judged AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no customer'
                   WHEN ts IS NULL THEN 'bad date'
                   WHEN upper(invoice) LIKE 'C%' THEN 'cancelled'
                   WHEN qty <= 0 THEN 'bad quantity'
                   WHEN price IS NULL OR qty * price <= 0 THEN 'bad amount' END AS fault
    FROM parsed
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY fault, invoice, stock_code, description, qty, ts, price, customer, country
        ORDER BY received_at NULLS LAST, source_file NULLS LAST) AS copy
    FROM judged
)
SELECT source_file, CASE WHEN fault IS NOT NULL THEN fault WHEN copy > 1 THEN 'repeated' ELSE 'kept' END AS reason,
       count(*) AS lines
FROM numbered GROUP BY ALL
