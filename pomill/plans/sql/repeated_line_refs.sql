WITH r AS (SELECT order_line_ref, count(*) AS n_lines, max(order_line_id) AS last_line_id FROM order_lines GROUP BY 1 HAVING count(*) > 1)
SELECT r.order_line_ref, r.n_lines, r.last_line_id,
       (SELECT count(*) FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_line_ref = r.order_line_ref) AS n_invoices,
       (SELECT count(*) FROM invoices i WHERE i.order_line_id = r.last_line_id) AS n_invoices_on_last
FROM r
