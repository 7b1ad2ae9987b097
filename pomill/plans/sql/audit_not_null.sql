SELECT 'po_suppliers' AS table_name, 'not_null' AS rule, 'supplier_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM po_suppliers WHERE supplier_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'po_suppliers' AS table_name, 'not_null' AS rule, 'supplier_name' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM po_suppliers WHERE supplier_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'purchase_orders' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'purchase_orders' AS table_name, 'not_null' AS rule, 'order_ref' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE order_ref IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'purchase_orders' AS table_name, 'not_null' AS rule, 'order_total_amount' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE order_total_amount IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'purchase_orders' AS table_name, 'not_null' AS rule, 'supplier_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE supplier_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'purchase_orders' AS table_name, 'not_null' AS rule, 'order_date' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE order_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'purchase_orders' AS table_name, 'not_null' AS rule, 'status_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE status_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS rule, 'order_line_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE order_line_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS rule, 'order_line_amount' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE order_line_amount IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS rule, 'status_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE status_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS rule, 'order_line_ref' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE order_line_ref IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'invoices' AS table_name, 'not_null' AS rule, 'invoice_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM invoices WHERE invoice_id IS NULL HAVING count(*) > 0
