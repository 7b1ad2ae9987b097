SELECT supplier_id, CASE WHEN supplier_name IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(supplier_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END AS display_name, CASE length(supp_contact_1) WHEN 7 THEN substr(supp_contact_1, 1, 3) || '-' || substr(supp_contact_1, 4, 4) WHEN 8 THEN substr(supp_contact_1, 1, 4) || '-' || substr(supp_contact_1, 5, 4) END AS phone_1, CASE length(supp_contact_2) WHEN 7 THEN substr(supp_contact_2, 1, 3) || '-' || substr(supp_contact_2, 4, 4) WHEN 8 THEN substr(supp_contact_2, 1, 4) || '-' || substr(supp_contact_2, 5, 4) END AS phone_2,
       coalesce(length(supp_contact_1) NOT IN (7, 8), false) OR coalesce(length(supp_contact_2) NOT IN (7, 8), false) AS phone_invalid,
       regexp_full_match(supp_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}') AS email_valid
FROM po_suppliers
