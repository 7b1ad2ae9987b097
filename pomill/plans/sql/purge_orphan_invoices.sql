SELECT order_ref, nullif(invoice_reference, '') AS invoice_reference, nullif(invoice_date, '') AS invoice_date,
       nullif(invoice_status, '') AS invoice_status, nullif(invoice_hold_reason, '') AS invoice_hold_reason,
       nullif(invoice_amount, '') AS invoice_amount, nullif(invoice_description, '') AS invoice_description
FROM order_mgt r WHERE NOT EXISTS (SELECT 1 FROM order_mgt l WHERE length(l.order_ref) > 10 AND l.order_ref = r.order_ref)
