SELECT supplier_id, count(*) FILTER (WHERE regexp_matches(order_ref, '[0-9]')) AS total_orders,
       CAST(sum(order_total_amount) AS DECIMAL(20,2)) AS order_total_amount
FROM purchase_orders WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31' GROUP BY supplier_id
