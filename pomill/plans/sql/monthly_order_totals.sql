SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS n_orders,
       CAST(sum(order_total_amount) AS DECIMAL(20,2)) AS order_total_amount, count(DISTINCT supplier_id) AS n_suppliers
FROM purchase_orders GROUP BY 1
