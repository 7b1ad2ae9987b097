SELECT i.invoice_id, i.order_line_id, l.order_id, l.order_line_ref, l.order_line_amount, i.invoice_amount,
       CAST(i.invoice_amount - l.order_line_amount AS DECIMAL(11,2)) AS difference
FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id
WHERE i.invoice_amount IS NOT NULL AND i.invoice_amount <> l.order_line_amount
