-- Normalised header and alias target of every column of the three exports.
WITH cols AS (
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
)
SELECT c.table_name, c.position, c.source_column, c.normalised, a.target AS alias_target
FROM cols c LEFT JOIN aliases a ON a.alias = c.normalised
