SELECT row_number() OVER (ORDER BY supplier_name, supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email) AS supplier_id, * FROM (SELECT DISTINCT nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email FROM order_mgt)
