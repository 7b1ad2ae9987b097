SELECT supp_contact_number, nullif(replace(replace(list_filter(string_split(r, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(r, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2 FROM (SELECT DISTINCT supp_contact_number, CASE WHEN strlen(supp_contact_number) > 50 THEN 'INVALID CONTACT' ELSE translate(supp_contact_number, 'sSlIoO', '551100') END AS r FROM order_mgt WHERE supp_contact_number <> '')
