SELECT t.supplier_id, s.supplier_name, t.order_total_amount, CAST(t.rnk AS INTEGER) AS rnk
FROM (SELECT supplier_id, total AS order_total_amount,
             (SELECT count(*) FROM (SELECT supplier_id, sum(order_total_amount) AS total FROM purchase_orders GROUP BY 1) x WHERE x.total > y.total) + 1 AS rnk
      FROM (SELECT supplier_id, CAST(sum(order_total_amount) AS DECIMAL(20,2)) AS total FROM purchase_orders GROUP BY 1) y) t
LEFT JOIN po_suppliers s ON t.supplier_id = s.supplier_id
WHERE t.rnk <= 10
