WITH first AS (
  SELECT l.order_id, min(i.invoice_date) AS first_invoice
  FROM invoices i JOIN order_lines l ON i.order_line_id = l.order_line_id
  WHERE i.invoice_date IS NOT NULL
  GROUP BY l.order_id),
lead AS (
  SELECT o.supplier_id, CAST(f.first_invoice - o.order_date AS INTEGER) AS days
  FROM purchase_orders o JOIN first f ON o.order_id = f.order_id)
SELECT supplier_id, count(*) AS n_orders, min(days) AS min_days, max(days) AS max_days,
       round(sum(days) / count(*), 2) AS avg_days
FROM lead GROUP BY supplier_id
