SELECT row_number() OVER (ORDER BY order_ref ASC NULLS LAST, order_date ASC NULLS LAST, supplier_name ASC NULLS LAST, supp_contact_name ASC NULLS LAST, supp_address ASC NULLS LAST, supp_contact_number ASC NULLS LAST, supp_email ASC NULLS LAST, order_total_amount ASC NULLS LAST, order_description ASC NULLS LAST, order_status ASC NULLS LAST, order_line_amount ASC NULLS LAST, invoice_reference ASC NULLS LAST, invoice_date ASC NULLS LAST, invoice_status ASC NULLS LAST, invoice_hold_reason ASC NULLS LAST, invoice_amount ASC NULLS LAST, invoice_description ASC NULLS LAST) AS row_id, order_ref, order_date, supplier_name, supp_contact_name, supp_address, supp_contact_number, supp_email, order_total_amount, order_description, order_status, order_line_amount, invoice_reference, invoice_date, invoice_status, invoice_hold_reason, invoice_amount, invoice_description FROM order_mgt
