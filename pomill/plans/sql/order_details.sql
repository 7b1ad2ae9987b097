SELECT TRY_CAST(nullif(regexp_extract(o.order_ref, '[0-9]+'), '') AS BIGINT) AS order_reference, upper(strftime(o.order_date, '%b-%Y')) AS order_date, o.order_date AS order_date_date,
       o.order_description, regexp_replace(format('{:,.2f}', o.order_total_amount), '^(-?)0\.', '\1.') AS order_total_amount, o.order_total_amount AS order_total_amount_nbr,
       CASE o.status_id WHEN 1 THEN 'Open' WHEN 2 THEN 'Closed' WHEN 3 THEN 'Cancelled' WHEN 4 THEN 'Received' END AS order_status, CASE WHEN s.supplier_name IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(s.supplier_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END AS supplier_name,
       g.invoice_reference, regexp_replace(format('{:,.2f}', g.invoice_amount), '^(-?)0\.', '\1.') AS invoice_amount, a.action, s.supplier_id, g.invoice_references_concat
FROM purchase_orders o
LEFT JOIN po_suppliers s ON o.supplier_id = s.supplier_id
LEFT JOIN (SELECT order_ref,
       CAST(sum(coalesce(invoice_amount, 0)) AS DECIMAL(22,2)) AS invoice_amount,
       substr(min(invoice_reference), 1, 14) AS invoice_reference,
       string_agg(invoice_reference, '|' ORDER BY invoice_date ASC NULLS LAST, invoice_reference ASC) AS invoice_references_concat
FROM (SELECT i.invoice_id, i.invoice_reference, i.invoice_date,
       CASE i.status_id WHEN 1 THEN 'Paid' WHEN 2 THEN 'Pending' END AS invoice_status,
       i.invoice_hold_reason, i.invoice_amount, i.invoice_description, i.order_line_id,
       l.order_line_ref, o.order_ref, o.order_id
FROM invoices i
LEFT JOIN order_lines l ON i.order_line_id = l.order_line_id
LEFT JOIN purchase_orders o ON l.order_id = o.order_id) d
GROUP BY order_ref) g ON o.order_ref = g.order_ref
LEFT JOIN (SELECT o.order_id, CASE WHEN EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND i.status_id = 2) THEN 'To follow up' WHEN EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND i.status_id IS NULL) THEN 'To verify' WHEN EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND true) AND NOT EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND i.status_id IS DISTINCT FROM 1) THEN 'OK' ELSE 'Unknown Status' END AS action FROM purchase_orders o) a ON o.order_id = a.order_id
ORDER BY o.order_date DESC
