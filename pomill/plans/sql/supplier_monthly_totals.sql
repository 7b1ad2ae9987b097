SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, count(*) AS n_orders,
       count(*) FILTER (WHERE regexp_matches(order_ref, '[0-9]')) AS n_numbered,
       CAST(sum(order_total_amount) AS DECIMAL(20,2)) AS order_total_amount
FROM purchase_orders GROUP BY 1, 2
