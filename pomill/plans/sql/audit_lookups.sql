WITH s AS (SELECT DISTINCT nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email FROM (SELECT * FROM order_mgt UNION ALL SELECT * FROM order_mgt_late)), b AS (SELECT * FROM order_mgt UNION ALL SELECT * FROM order_mgt_late)
SELECT 'suppliers' AS table_name, 'ambiguous_lookup' AS rule, 'supplier_name' AS column_name, supplier_name AS value, count(*) AS n_rows FROM s
WHERE supplier_name IN (SELECT supplier_name FROM b WHERE length(order_ref) = 10 AND order_status IN ('Open','Closed','Cancelled','Received')) GROUP BY supplier_name HAVING count(*) > 1
UNION ALL
SELECT 'purchase_orders', 'ambiguous_lookup', 'order_ref', order_ref, count(*) FROM b WHERE length(order_ref) = 10 AND order_status IN ('Open','Closed','Cancelled','Received')
  AND order_ref IN (SELECT substr(order_ref, 1, 10) FROM b WHERE length(order_ref) > 10) GROUP BY order_ref HAVING count(*) > 1
