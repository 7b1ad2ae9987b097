SELECT 'po_suppliers' AS table_name, 'unique' AS rule, 'supplier_id' AS column_name, CAST(supplier_id AS VARCHAR) AS value, count(*) AS n_rows FROM po_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'po_suppliers' AS table_name, 'unique' AS rule, 'supp_email' AS column_name, CAST(supp_email AS VARCHAR) AS value, count(*) AS n_rows FROM po_suppliers WHERE supp_email IS NOT NULL GROUP BY supp_email HAVING count(*) > 1
UNION ALL
SELECT 'purchase_orders' AS table_name, 'unique' AS rule, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, 'unique' AS rule, 'order_line_id' AS column_name, CAST(order_line_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'unique' AS rule, 'invoice_id' AS column_name, CAST(invoice_id AS VARCHAR) AS value, count(*) AS n_rows FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
