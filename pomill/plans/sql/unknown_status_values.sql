SELECT 'order_status' AS column_name, nullif(order_status, '') AS value, count(*) AS n_rows FROM order_mgt
WHERE length(order_ref) >= 10 AND (order_status IN ('Open','Closed','Cancelled','Received')) IS NOT TRUE GROUP BY 2
UNION ALL
SELECT 'invoice_status', invoice_status, count(*) FROM order_mgt WHERE invoice_status <> '' AND invoice_status NOT IN ('Paid', 'Pending') GROUP BY 2
