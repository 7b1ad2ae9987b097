WITH amounts AS (
  SELECT order_ref, order_status, 'order_total_amount' AS column_name, order_total_amount AS value FROM order_mgt
  UNION ALL SELECT order_ref, order_status, 'order_line_amount', order_line_amount FROM order_mgt
  UNION ALL SELECT order_ref, order_status, 'invoice_amount', invoice_amount FROM order_mgt),
numbers AS (
  SELECT *, CASE WHEN regexp_full_match(translate(value, 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(translate(value, 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS amount
  FROM amounts WHERE value <> '')
SELECT column_name,
       CASE WHEN amount IS NULL THEN 'unreadable'
            WHEN column_name = 'order_total_amount' AND length(order_ref) = 10 AND order_status IN ('Open', 'Closed', 'Cancelled', 'Received') THEN 'loaded'
            WHEN column_name <> 'order_total_amount' AND length(order_ref) > 10 THEN 'loaded'
            ELSE 'left_out' END AS outcome,
       count(*) AS n_values, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM numbers GROUP BY 1, 2
