SELECT o.order_id, o.order_ref, o.order_total_amount,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = o.order_id) AS n_lines,
       CAST(coalesce((SELECT sum(order_line_amount) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS DECIMAL(20,2)) AS line_total,
       (SELECT count(*) FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id) AS n_invoices,
       CAST(coalesce((SELECT sum(i.invoice_amount) FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id), 0) AS DECIMAL(20,2)) AS invoice_total
FROM purchase_orders o
