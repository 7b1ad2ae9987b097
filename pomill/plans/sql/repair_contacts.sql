SELECT DISTINCT supp_contact_number, CASE WHEN strlen(supp_contact_number) > 50 THEN 'INVALID CONTACT' ELSE translate(supp_contact_number, 'sSlIoO', '551100') END AS repaired FROM order_mgt WHERE supp_contact_number <> ''
