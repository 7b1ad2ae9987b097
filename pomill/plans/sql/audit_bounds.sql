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
