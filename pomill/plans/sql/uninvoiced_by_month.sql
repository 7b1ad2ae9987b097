WITH l AS (SELECT l.order_line_id, o.supplier_id, o.order_date, l.order_line_amount FROM order_lines l JOIN purchase_orders o USING (order_id) WHERE l.status_id IS DISTINCT FROM 3),
b AS (SELECT l.supplier_id, coalesce(i.invoice_date, l.order_date) AS day, i.invoice_amount FROM invoices i JOIN l USING (order_line_id)),
s AS (SELECT supplier_id, unnest(generate_series(date_trunc('month', min(order_date)), (SELECT date_trunc('month', max(order_date)) FROM purchase_orders), INTERVAL 1 MONTH)) AS month FROM l GROUP BY supplier_id),
t AS (SELECT supplier_id, CAST(month AS DATE) AS month,
             CAST(coalesce((SELECT sum(order_line_amount) FROM l WHERE l.supplier_id = s.supplier_id AND l.order_date <= last_day(s.month)), 0) AS DECIMAL(20,2)) AS ordered_total,
             CAST(coalesce((SELECT sum(invoice_amount) FROM b WHERE b.supplier_id = s.supplier_id AND b.day <= last_day(s.month)), 0) AS DECIMAL(20,2)) AS invoiced_total
      FROM s)
SELECT *, CAST(ordered_total - invoiced_total AS DECIMAL(20,2)) AS open_total FROM t
