WITH pending AS (
  SELECT o.supplier_id, coalesce(i.invoice_amount, 0) AS amount, DATE '2023-12-31' - i.invoice_date AS age
  FROM invoices i LEFT JOIN order_lines l ON i.order_line_id = l.order_line_id LEFT JOIN purchase_orders o ON l.order_id = o.order_id
  WHERE i.status_id = 2 AND (i.invoice_date IS NULL OR i.invoice_date <= DATE '2023-12-31')),
sums AS (
  SELECT supplier_id, count(*) AS n_invoices, CAST(sum(amount) AS DECIMAL(20,2)) AS pending_total,
         CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 0 AND 30), 0) AS DECIMAL(20,2)) AS days_0_30,
         CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS days_31_60,
         CAST(coalesce(sum(amount) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS days_61_90,
         CAST(coalesce(sum(amount) FILTER (WHERE age > 90), 0) AS DECIMAL(20,2)) AS days_over_90,
         CAST(coalesce(sum(amount) FILTER (WHERE age IS NULL), 0) AS DECIMAL(20,2)) AS undated
  FROM pending GROUP BY supplier_id)
SELECT s.supplier_id, p.supplier_name, s.* EXCLUDE (supplier_id)
FROM sums s LEFT JOIN po_suppliers p ON s.supplier_id = p.supplier_id
