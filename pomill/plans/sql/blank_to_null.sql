SELECT nullif(order_ref, '') AS order_ref, nullif(order_date, '') AS order_date, nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(supp_contact_number, '') AS supp_contact_number, nullif(supp_email, '') AS supp_email, nullif(order_total_amount, '') AS order_total_amount, nullif(order_description, '') AS order_description, nullif(order_status, '') AS order_status, nullif(order_line_amount, '') AS order_line_amount, nullif(invoice_reference, '') AS invoice_reference, nullif(invoice_date, '') AS invoice_date, nullif(invoice_status, '') AS invoice_status, nullif(invoice_hold_reason, '') AS invoice_hold_reason, nullif(invoice_amount, '') AS invoice_amount, nullif(invoice_description, '') AS invoice_description FROM order_mgt
