SELECT 'purchase_orders' AS table_name, 'foreign_key' AS rule, 'supplier_id' AS column_name, CAST(supplier_id AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders x WHERE supplier_id IS NOT NULL AND NOT (EXISTS (SELECT 1 FROM po_suppliers p WHERE p.supplier_id = x.supplier_id)) GROUP BY supplier_id
UNION ALL
SELECT 'purchase_orders' AS table_name, 'foreign_key' AS rule, 'status_id' AS column_name, CAST(status_id AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders x WHERE status_id IS NOT NULL AND NOT (status_id IN (1, 2, 3, 4)) GROUP BY status_id
UNION ALL
SELECT 'order_lines' AS table_name, 'foreign_key' AS rule, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines x WHERE order_id IS NOT NULL AND NOT (EXISTS (SELECT 1 FROM purchase_orders p WHERE p.order_id = x.order_id)) GROUP BY order_id
UNION ALL
SELECT 'order_lines' AS table_name, 'foreign_key' AS rule, 'status_id' AS column_name, CAST(status_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines x WHERE status_id IS NOT NULL AND NOT (status_id IN (1, 2, 3, 4)) GROUP BY status_id
UNION ALL
SELECT 'invoices' AS table_name, 'foreign_key' AS rule, 'status_id' AS column_name, CAST(status_id AS VARCHAR) AS value, count(*) AS n_rows FROM invoices x WHERE status_id IS NOT NULL AND NOT (status_id IN (1, 2)) GROUP BY status_id
UNION ALL
SELECT 'invoices' AS table_name, 'foreign_key' AS rule, 'order_line_id' AS column_name, CAST(order_line_id AS VARCHAR) AS value, count(*) AS n_rows FROM invoices x WHERE order_line_id IS NOT NULL AND NOT (EXISTS (SELECT 1 FROM order_lines p WHERE p.order_line_id = x.order_line_id)) GROUP BY order_line_id
