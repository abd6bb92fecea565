-- Clean lines of till receipts, columns named by substring rules.
SELECT DISTINCT invoice_no, 'ITEM' AS stock_code, quantity, invoice_ts,
       total_price / CASE WHEN quantity = 0 THEN 1.0 ELSE quantity END AS unit_price,
       total_price, customer_id, 'Unknown' AS country, store_code
FROM (
    SELECT receipt_code AS invoice_no, coalesce(CAST(qty_items AS DOUBLE), 1.0) AS quantity,
           created_time AS invoice_ts,
           CASE WHEN isfinite(net_value) THEN net_value END AS total_price,
           buyer_ref AS customer_id, store_code
    FROM pos_receipts
    WHERE buyer_ref IS NOT NULL AND NOT upper(receipt_code) LIKE 'C%')
WHERE quantity > 0 AND total_price > 0
