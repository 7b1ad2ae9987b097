SELECT supplier_id, order_id, order_ref, order_total_amount FROM purchase_orders o
WHERE 1 + (SELECT count(*) FROM purchase_orders p WHERE p.supplier_id = o.supplier_id AND p.order_total_amount > o.order_total_amount) = 2
