SELECT order_ref, order_date, supplier_name, supp_contact_name, supp_address, supp_contact_number, supp_email, order_total_amount, order_description, order_status, order_line_amount, invoice_reference, invoice_date, invoice_status, invoice_hold_reason, invoice_amount, invoice_description, count(*) AS n_copies FROM order_mgt GROUP BY ALL HAVING count(*) > 1
