SELECT DISTINCT supplier_name, CASE WHEN supplier_name IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(supplier_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END AS title_name FROM po_suppliers
