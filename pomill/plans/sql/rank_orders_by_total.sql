SELECT order_id, order_total_amount, rank() OVER (ORDER BY order_total_amount DESC) AS rnk FROM purchase_orders
