SELECT 'order_ref' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE order_ref IS NULL) AS n_null, count(*) FILTER (WHERE order_ref = '') AS n_blank,
       count(DISTINCT order_ref) AS n_distinct, CAST(max(strlen(order_ref)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'order_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE order_date IS NULL) AS n_null, count(*) FILTER (WHERE order_date = '') AS n_blank,
       count(DISTINCT order_date) AS n_distinct, CAST(max(strlen(order_date)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'supplier_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE supplier_name IS NULL) AS n_null, count(*) FILTER (WHERE supplier_name = '') AS n_blank,
       count(DISTINCT supplier_name) AS n_distinct, CAST(max(strlen(supplier_name)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'supp_contact_name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE supp_contact_name IS NULL) AS n_null, count(*) FILTER (WHERE supp_contact_name = '') AS n_blank,
       count(DISTINCT supp_contact_name) AS n_distinct, CAST(max(strlen(supp_contact_name)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'supp_address' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE supp_address IS NULL) AS n_null, count(*) FILTER (WHERE supp_address = '') AS n_blank,
       count(DISTINCT supp_address) AS n_distinct, CAST(max(strlen(supp_address)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'supp_contact_number' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE supp_contact_number IS NULL) AS n_null, count(*) FILTER (WHERE supp_contact_number = '') AS n_blank,
       count(DISTINCT supp_contact_number) AS n_distinct, CAST(max(strlen(supp_contact_number)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'supp_email' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE supp_email IS NULL) AS n_null, count(*) FILTER (WHERE supp_email = '') AS n_blank,
       count(DISTINCT supp_email) AS n_distinct, CAST(max(strlen(supp_email)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'order_total_amount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE order_total_amount IS NULL) AS n_null, count(*) FILTER (WHERE order_total_amount = '') AS n_blank,
       count(DISTINCT order_total_amount) AS n_distinct, CAST(max(strlen(order_total_amount)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'order_description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE order_description IS NULL) AS n_null, count(*) FILTER (WHERE order_description = '') AS n_blank,
       count(DISTINCT order_description) AS n_distinct, CAST(max(strlen(order_description)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'order_status' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE order_status IS NULL) AS n_null, count(*) FILTER (WHERE order_status = '') AS n_blank,
       count(DISTINCT order_status) AS n_distinct, CAST(max(strlen(order_status)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'order_line_amount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE order_line_amount IS NULL) AS n_null, count(*) FILTER (WHERE order_line_amount = '') AS n_blank,
       count(DISTINCT order_line_amount) AS n_distinct, CAST(max(strlen(order_line_amount)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'invoice_reference' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE invoice_reference IS NULL) AS n_null, count(*) FILTER (WHERE invoice_reference = '') AS n_blank,
       count(DISTINCT invoice_reference) AS n_distinct, CAST(max(strlen(invoice_reference)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'invoice_date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE invoice_date IS NULL) AS n_null, count(*) FILTER (WHERE invoice_date = '') AS n_blank,
       count(DISTINCT invoice_date) AS n_distinct, CAST(max(strlen(invoice_date)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'invoice_status' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE invoice_status IS NULL) AS n_null, count(*) FILTER (WHERE invoice_status = '') AS n_blank,
       count(DISTINCT invoice_status) AS n_distinct, CAST(max(strlen(invoice_status)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'invoice_hold_reason' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE invoice_hold_reason IS NULL) AS n_null, count(*) FILTER (WHERE invoice_hold_reason = '') AS n_blank,
       count(DISTINCT invoice_hold_reason) AS n_distinct, CAST(max(strlen(invoice_hold_reason)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'invoice_amount' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE invoice_amount IS NULL) AS n_null, count(*) FILTER (WHERE invoice_amount = '') AS n_blank,
       count(DISTINCT invoice_amount) AS n_distinct, CAST(max(strlen(invoice_amount)) AS INTEGER) AS max_bytes FROM order_mgt
UNION ALL
SELECT 'invoice_description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE invoice_description IS NULL) AS n_null, count(*) FILTER (WHERE invoice_description = '') AS n_blank,
       count(DISTINCT invoice_description) AS n_distinct, CAST(max(strlen(invoice_description)) AS INTEGER) AS max_bytes FROM order_mgt
