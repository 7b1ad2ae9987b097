SELECT CASE WHEN length(order_ref) = 10 AND order_status IN ('Open','Closed','Cancelled','Received') THEN 'header' WHEN length(order_ref) = 10 THEN 'dropped_header'
            WHEN length(order_ref) > 10 THEN 'line' ELSE 'other' END AS kind,
       count(*) AS n_rows, count(*) FILTER (WHERE invoice_reference <> '') AS n_with_invoice
FROM order_mgt GROUP BY 1
