SELECT order_ref, nullif(order_status, '') AS order_status, count(*) AS n_rows,
       EXISTS (SELECT 1 FROM order_mgt l WHERE length(l.order_ref) > 10 AND starts_with(l.order_ref, h.order_ref)) AS has_lines
FROM order_mgt h WHERE length(order_ref) = 10 AND (order_status IN ('Open','Closed','Cancelled','Received')) IS NOT TRUE GROUP BY h.order_ref, 2
