SELECT DISTINCT order_ref, TRY_CAST(nullif(regexp_extract(order_ref, '[0-9]+'), '') AS BIGINT) AS order_number FROM purchase_orders
