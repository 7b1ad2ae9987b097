SELECT amount_text, CASE WHEN regexp_full_match(translate(amount_text, 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(amount_text, 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS amount FROM (
  SELECT order_total_amount AS amount_text FROM order_mgt UNION SELECT order_line_amount FROM order_mgt UNION SELECT invoice_amount FROM order_mgt)
WHERE amount_text <> ''
