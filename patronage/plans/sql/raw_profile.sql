-- Rows, columns, missing cells and repeated rows of the raw export.
WITH counts AS (
    SELECT count(*) AS n_rows,
           sum((invoice IS NULL)::INT + (stock_code IS NULL)::INT + (description IS NULL)::INT
               + (quantity IS NULL)::INT + (invoice_date IS NULL)::INT + (unit_price IS NULL)::INT
               + (customer_id IS NULL)::INT + (country IS NULL)::INT + (source_file IS NULL)::INT
               + (received_at IS NULL)::INT) AS null_cells
    FROM invoice_lines
), dist AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM invoice_lines))
SELECT n_rows, CAST(10 AS INTEGER) AS n_cols,
       round_even(100.0 * null_cells / (n_rows * 10) * 10, 0) / 10 AS missing_pct,
       round_even(100.0 * (n_rows - n_distinct) / n_rows * 10, 0) / 10 AS dup_pct
FROM counts, dist
