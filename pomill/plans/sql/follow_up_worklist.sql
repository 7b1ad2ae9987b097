SELECT i.invoice_id, i.invoice_reference, i.invoice_date, i.invoice_amount, i.invoice_hold_reason,
       o.order_id, o.order_ref, o.supplier_id, s.supplier_name
FROM invoices i
LEFT JOIN order_lines l ON i.order_line_id = l.order_line_id
LEFT JOIN purchase_orders o ON l.order_id = o.order_id
LEFT JOIN po_suppliers s ON o.supplier_id = s.supplier_id
WHERE i.status_id = 2
