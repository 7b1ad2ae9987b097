SELECT DISTINCT supp_email, regexp_full_match(supp_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}') AS is_valid FROM order_mgt WHERE supp_email IS NOT NULL
