SELECT i.invoice_id, i.invoice_reference, i.invoice_date,
       CASE i.status_id WHEN 1 THEN 'Paid' WHEN 2 THEN 'Pending' END AS invoice_status,
       i.invoice_hold_reason, i.invoice_amount, i.invoice_description, i.order_line_id,
       l.order_line_ref, o.order_ref, o.order_id
FROM invoices i
LEFT JOIN order_lines l ON i.order_line_id = l.order_line_id
LEFT JOIN purchase_orders o ON l.order_id = o.order_id
