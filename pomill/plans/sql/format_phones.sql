SELECT contact, CASE length(contact) WHEN 7 THEN substr(contact, 1, 3) || '-' || substr(contact, 4, 4) WHEN 8 THEN substr(contact, 1, 4) || '-' || substr(contact, 5, 4) END AS formatted, length(contact) NOT IN (7, 8) AS invalid FROM (
  SELECT supp_contact_1 AS contact FROM po_suppliers UNION SELECT supp_contact_2 FROM po_suppliers) WHERE contact IS NOT NULL
