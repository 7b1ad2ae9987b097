SELECT o.supplier_id, lower(trim(i.invoice_reference, ' ')) AS invoice_reference, count(*) AS n_invoices,
       count(DISTINCT o.order_id) AS n_orders,
       CAST(coalesce(sum(i.invoice_amount), 0) AS DECIMAL(20,2)) AS invoice_total,
       count(*) FILTER (WHERE i.status_id = 1) AS n_paid,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.status_id = 1), 0) AS DECIMAL(20,2)) AS paid_total
FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id JOIN purchase_orders o ON l.order_id = o.order_id
WHERE trim(i.invoice_reference, ' ') <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
