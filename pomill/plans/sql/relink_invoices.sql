WITH g AS (SELECT order_line_ref, order_line_id, order_line_amount AS amount FROM order_lines WHERE order_line_ref IN (SELECT order_line_ref FROM order_lines GROUP BY 1 HAVING count(*) > 1)),
b AS (SELECT g.order_line_ref, i.invoice_id, i.invoice_amount AS amount FROM invoices i JOIN g USING (order_line_id)),
a AS (SELECT i.invoice_id, l.order_line_id FROM (SELECT *, row_number() OVER (PARTITION BY order_line_ref, amount ORDER BY order_line_id) AS k FROM g) l
      JOIN (SELECT *, row_number() OVER (PARTITION BY order_line_ref, amount ORDER BY invoice_id) AS k FROM b) i USING (order_line_ref, amount, k)),
r AS (SELECT i.invoice_id, l.order_line_id FROM (SELECT *, row_number() OVER (PARTITION BY order_line_ref ORDER BY order_line_id) AS k FROM g WHERE order_line_id NOT IN (SELECT order_line_id FROM a)) l
      JOIN (SELECT *, row_number() OVER (PARTITION BY order_line_ref ORDER BY invoice_id) AS k FROM b WHERE invoice_id NOT IN (SELECT invoice_id FROM a)) i USING (order_line_ref, k))
SELECT i.invoice_id, i.order_line_id AS old_line_id, coalesce(a.order_line_id, r.order_line_id, i.order_line_id) AS order_line_id,
       CASE WHEN a.invoice_id IS NOT NULL THEN 'amount' WHEN r.invoice_id IS NOT NULL THEN 'order' ELSE 'kept' END AS matched_by
FROM invoices i LEFT JOIN a USING (invoice_id) LEFT JOIN r USING (invoice_id)
