SELECT action, count(*) AS n_orders FROM (SELECT o.order_id, CASE WHEN EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND i.status_id = 2) THEN 'To follow up' WHEN EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND i.status_id IS NULL) THEN 'To verify' WHEN EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND true) AND NOT EXISTS (SELECT 1 FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id WHERE l.order_id = o.order_id AND i.status_id IS DISTINCT FROM 1) THEN 'OK' ELSE 'Unknown Status' END AS action FROM purchase_orders o) a GROUP BY action
