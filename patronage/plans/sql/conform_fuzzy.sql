-- Substring-rule target of every export column that no alias names, visited left to right.
WITH RECURSIVE cols AS (
    SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_column,
           trim(regexp_replace(regexp_replace(lower(trim(column_name)), '\([^)]*\)', '', 'g'),
                               '[^a-z0-9]+', '_', 'g'), '_') AS normalised
    FROM information_schema.columns
    WHERE table_name IN ('invoice_lines', 'app_payments', 'pos_receipts')
), aliases(alias, target) AS (
    -- Known header aliases (normalised form) and the canonical column each names.
    VALUES
    ('bill_no', 'invoice_no'), ('billno', 'invoice_no'), ('invoice', 'invoice_no'),
    ('invoice_no', 'invoice_no'), ('invoiceno', 'invoice_no'), ('order', 'invoice_no'),
    ('order_id', 'invoice_no'), ('orderid', 'invoice_no'), ('ordernumber', 'invoice_no'),
    ('receipt', 'invoice_no'), ('transaction', 'invoice_no'), ('transaction_id', 'invoice_no'),
    ('transactionid', 'invoice_no'), ('item_id', 'stock_code'), ('itemcode', 'stock_code'),
    ('itemid', 'stock_code'), ('product_id', 'stock_code'), ('productid', 'stock_code'),
    ('sku', 'stock_code'), ('stock_code', 'stock_code'), ('stockcode', 'stock_code'),
    ('description', 'description'), ('item', 'description'), ('itemname', 'description'),
    ('product', 'description'), ('product_name', 'description'), ('productname', 'description'),
    ('count', 'quantity'), ('qty', 'quantity'), ('quantity', 'quantity'), ('units', 'quantity'),
    ('units_sold', 'quantity'), ('unitssold', 'quantity'), ('date', 'invoice_ts'),
    ('datetime', 'invoice_ts'), ('invoicedate', 'invoice_ts'), ('order_date', 'invoice_ts'),
    ('orderdate', 'invoice_ts'), ('purchase_date', 'invoice_ts'), ('purchasedate', 'invoice_ts'),
    ('timestamp', 'invoice_ts'), ('transactiondate', 'invoice_ts'), ('invoice_ts', 'invoice_ts'),
    ('price', 'unit_price'), ('price_per_unit', 'unit_price'), ('priceperunit', 'unit_price'),
    ('unit_price', 'unit_price'), ('unitprice', 'unit_price'), ('client', 'customer_id'),
    ('client_id', 'customer_id'), ('clientid', 'customer_id'), ('cust_id', 'customer_id'),
    ('custid', 'customer_id'), ('customer', 'customer_id'), ('customer_id', 'customer_id'),
    ('customerid', 'customer_id'), ('user', 'customer_id'), ('user_id', 'customer_id'),
    ('userid', 'customer_id'), ('country', 'country'), ('market', 'country'), ('nation', 'country'),
    ('region', 'country'), ('amount', 'total_price'), ('amount_paid', 'total_price'),
    ('amountpaid', 'total_price'), ('final_price', 'total_price'), ('finalprice', 'total_price'),
    ('grand_total', 'total_price'), ('grandtotal', 'total_price'), ('line_total', 'total_price'),
    ('linetotal', 'total_price'), ('net_price', 'total_price'), ('netprice', 'total_price'),
    ('order_value', 'total_price'), ('ordertotal', 'total_price'), ('ordervalue', 'total_price'),
    ('paidamount', 'total_price'), ('purchase_amount', 'total_price'), ('purchaseamount', 'total_price'),
    ('revenue', 'total_price'), ('sales', 'total_price'), ('spend', 'total_price'),
    ('subtotal', 'total_price'), ('total', 'total_price'), ('total_amount', 'total_price'),
    ('total_price', 'total_price'), ('totalamount', 'total_price'), ('totalprice', 'total_price')
), named AS (
    SELECT c.table_name, c.position, c.source_column, c.normalised, a.target AS alias_target
    FROM cols c LEFT JOIN aliases a ON a.alias = c.normalised
), rules(rule, target, first_any, second_any) AS (
    -- Ordered substring rules: a header must hold one of first_any and, when given, one of second_any.
    VALUES
    (1, 'total_price', 'final|net|paid|grand|order', 'price|amount|total|value'),
    (2, 'total_price', 'amount|total|revenue|sales|spend', NULL),
    (3, 'customer_id', 'custom|client|user|buyer', NULL),
    (4, 'invoice_ts', 'date|time', NULL),
    (5, 'quantity', 'qty|quant|units', NULL),
    (6, 'unit_price', 'price', NULL),
    (7, 'invoice_no', 'invoice|order|transac|bill|receipt', NULL),
    (8, 'country', 'countr|nation', NULL)
), free AS (
    SELECT table_name, position, source_column, normalised,
           row_number() OVER (PARTITION BY table_name ORDER BY position) AS step
    FROM named WHERE alias_target IS NULL
), start AS (
    SELECT table_name, coalesce(list(DISTINCT alias_target) FILTER (WHERE alias_target IS NOT NULL),
                                CAST([] AS VARCHAR[])) AS taken
    FROM named GROUP BY table_name
), matches AS (
    SELECT f.table_name, f.step, r.rule, r.target
    FROM free f JOIN rules r ON regexp_matches(f.normalised, r.first_any)
                            AND (r.second_any IS NULL OR regexp_matches(f.normalised, r.second_any))
), walk(table_name, step, taken, fuzzy_target) AS (
    SELECT table_name, CAST(0 AS BIGINT), taken, CAST(NULL AS VARCHAR) FROM start
    UNION ALL
    SELECT w.table_name, w.step + 1,
           CASE WHEN pick.target IS NULL THEN w.taken ELSE list_append(w.taken, pick.target) END,
           pick.target
    FROM walk w
    JOIN free f ON f.table_name = w.table_name AND f.step = w.step + 1
    LEFT JOIN (
        SELECT m.table_name, m.step, m.rule, m.target FROM matches m
    ) pick ON pick.table_name = w.table_name AND pick.step = w.step + 1
          AND NOT list_contains(w.taken, pick.target)
          AND pick.rule = (SELECT min(m2.rule) FROM matches m2
                           WHERE m2.table_name = w.table_name AND m2.step = w.step + 1
                             AND NOT list_contains(w.taken, m2.target))
)
SELECT f.table_name, CAST(f.position AS INTEGER) AS position, f.source_column, w.fuzzy_target
FROM walk w JOIN free f ON f.table_name = w.table_name AND f.step = w.step
