SELECT 'po_suppliers' AS table_name, 'unique' AS rule, 'supplier_id' AS column_name, CAST(supplier_id AS VARCHAR) AS value, count(*) AS n_rows FROM po_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'po_suppliers' AS table_name, 'unique' AS rule, 'supp_email' AS column_name, CAST(supp_email AS VARCHAR) AS value, count(*) AS n_rows FROM po_suppliers WHERE supp_email IS NOT NULL GROUP BY supp_email HAVING count(*) > 1
UNION ALL
SELECT 'purchase_orders' AS table_name, 'unique' AS rule, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, 'unique' AS rule, 'order_line_id' AS column_name, CAST(order_line_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices' AS table_name, 'unique' AS rule, 'invoice_id' AS column_name, CAST(invoice_id AS VARCHAR) AS value, count(*) AS n_rows FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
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
UNION ALL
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
UNION ALL
SELECT 'po_suppliers' AS table_name, 'width' AS rule, 'supplier_name' AS column_name, supplier_name AS value, count(*) AS n_rows FROM po_suppliers WHERE strlen(supplier_name) > 150 GROUP BY supplier_name
UNION ALL
SELECT 'po_suppliers' AS table_name, 'width' AS rule, 'supp_contact_name' AS column_name, supp_contact_name AS value, count(*) AS n_rows FROM po_suppliers WHERE strlen(supp_contact_name) > 50 GROUP BY supp_contact_name
UNION ALL
SELECT 'po_suppliers' AS table_name, 'width' AS rule, 'supp_address' AS column_name, supp_address AS value, count(*) AS n_rows FROM po_suppliers WHERE strlen(supp_address) > 200 GROUP BY supp_address
UNION ALL
SELECT 'po_suppliers' AS table_name, 'width' AS rule, 'supp_contact_1' AS column_name, supp_contact_1 AS value, count(*) AS n_rows FROM po_suppliers WHERE strlen(supp_contact_1) > 15 GROUP BY supp_contact_1
UNION ALL
SELECT 'po_suppliers' AS table_name, 'width' AS rule, 'supp_contact_2' AS column_name, supp_contact_2 AS value, count(*) AS n_rows FROM po_suppliers WHERE strlen(supp_contact_2) > 15 GROUP BY supp_contact_2
UNION ALL
SELECT 'po_suppliers' AS table_name, 'width' AS rule, 'supp_email' AS column_name, supp_email AS value, count(*) AS n_rows FROM po_suppliers WHERE strlen(supp_email) > 100 GROUP BY supp_email
UNION ALL
SELECT 'purchase_orders' AS table_name, 'width' AS rule, 'order_ref' AS column_name, order_ref AS value, count(*) AS n_rows FROM purchase_orders WHERE strlen(order_ref) > 20 GROUP BY order_ref
UNION ALL
SELECT 'purchase_orders' AS table_name, 'width' AS rule, 'order_description' AS column_name, order_description AS value, count(*) AS n_rows FROM purchase_orders WHERE strlen(order_description) > 1000 GROUP BY order_description
UNION ALL
SELECT 'order_lines' AS table_name, 'width' AS rule, 'order_description' AS column_name, order_description AS value, count(*) AS n_rows FROM order_lines WHERE strlen(order_description) > 1000 GROUP BY order_description
UNION ALL
SELECT 'order_lines' AS table_name, 'width' AS rule, 'order_line_ref' AS column_name, order_line_ref AS value, count(*) AS n_rows FROM order_lines WHERE strlen(order_line_ref) > 50 GROUP BY order_line_ref
UNION ALL
SELECT 'invoices' AS table_name, 'width' AS rule, 'invoice_reference' AS column_name, invoice_reference AS value, count(*) AS n_rows FROM invoices WHERE strlen(invoice_reference) > 30 GROUP BY invoice_reference
UNION ALL
SELECT 'invoices' AS table_name, 'width' AS rule, 'invoice_hold_reason' AS column_name, invoice_hold_reason AS value, count(*) AS n_rows FROM invoices WHERE strlen(invoice_hold_reason) > 2000 GROUP BY invoice_hold_reason
UNION ALL
SELECT 'invoices' AS table_name, 'width' AS rule, 'invoice_description' AS column_name, invoice_description AS value, count(*) AS n_rows FROM invoices WHERE strlen(invoice_description) > 1000 GROUP BY invoice_description
UNION ALL
SELECT 'purchase_orders' AS table_name, 'money' AS rule, 'order_total_amount' AS column_name, CAST(order_total_amount AS VARCHAR) AS value, count(*) AS n_rows FROM purchase_orders WHERE abs(order_total_amount) >= 100000000 GROUP BY order_total_amount
UNION ALL
SELECT 'order_lines' AS table_name, 'money' AS rule, 'order_line_amount' AS column_name, CAST(order_line_amount AS VARCHAR) AS value, count(*) AS n_rows FROM order_lines WHERE abs(order_line_amount) >= 100000000 GROUP BY order_line_amount
UNION ALL
SELECT 'invoices' AS table_name, 'money' AS rule, 'invoice_amount' AS column_name, CAST(invoice_amount AS VARCHAR) AS value, count(*) AS n_rows FROM invoices WHERE abs(invoice_amount) >= 100000000 GROUP BY invoice_amount
