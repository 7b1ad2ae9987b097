SELECT i.invoice_id, o.order_id, i.invoice_date, o.order_date, CAST(o.order_date - i.invoice_date AS INTEGER) AS days_before
FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id JOIN purchase_orders o ON l.order_id = o.order_id
WHERE i.invoice_date < o.order_date
