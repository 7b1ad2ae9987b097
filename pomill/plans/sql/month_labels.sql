SELECT DISTINCT order_date, upper(strftime(order_date, '%b-%Y')) AS label FROM purchase_orders
