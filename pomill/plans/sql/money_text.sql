SELECT amount, regexp_replace(format('{:,.2f}', amount), '^(-?)0\.', '\1.') AS text FROM (
  SELECT order_total_amount AS amount FROM purchase_orders UNION SELECT invoice_amount FROM invoices) WHERE amount IS NOT NULL
