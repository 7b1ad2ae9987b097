SELECT o.supplier_id,
       count(*) FILTER (WHERE i.status_id = 1) AS n_paid,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.status_id = 1), 0) AS DECIMAL(20,2)) AS paid_amount,
       count(*) FILTER (WHERE i.status_id = 2) AS n_pending,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.status_id = 2), 0) AS DECIMAL(20,2)) AS pending_amount,
       count(*) FILTER (WHERE i.status_id IS NULL) AS n_unset
FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id JOIN purchase_orders o ON l.order_id = o.order_id
GROUP BY o.supplier_id
