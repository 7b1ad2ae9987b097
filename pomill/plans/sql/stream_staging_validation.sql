WITH b AS (SELECT * FROM order_mgt UNION ALL SELECT * FROM order_mgt_late),
c AS (SELECT order_ref, nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address,
             nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email,
             nullif(order_date, '') AS order_date, nullif(order_total_amount, '') AS order_total_amount, nullif(order_status, '') AS order_status,
             nullif(order_line_amount, '') AS order_line_amount, nullif(invoice_date, '') AS invoice_date,
             coalesce(length(order_ref) = 10 AND order_status IN ('Open','Closed','Cancelled','Received'), false) AS kept, coalesce(length(order_ref) > 10, false) AS line
      FROM b),
recs AS (SELECT DISTINCT supplier_name, supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email FROM c),
shared AS (SELECT supp_email FROM recs WHERE supp_email IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
names AS (SELECT supplier_name, count(*) AS n FROM recs GROUP BY 1),
heads AS (SELECT order_ref, count(*) AS n FROM b WHERE length(order_ref) = 10 AND order_status IN ('Open','Closed','Cancelled','Received') GROUP BY 1)
SELECT order_ref, supplier_name, rule FROM (
  SELECT c.order_ref, c.supplier_name, unnest([CASE WHEN coalesce(c.supplier_name IS NULL, false) THEN 'null_supplier_name' END, CASE WHEN coalesce(c.kept AND (CASE WHEN regexp_matches(trim(replace(c.order_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(c.order_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(c.order_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(c.order_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(c.order_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(c.order_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END) IS NULL, false) THEN 'bad_order_date' END, CASE WHEN coalesce(c.kept AND ((CASE WHEN regexp_full_match(translate(c.order_total_amount, 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(c.order_total_amount, 'sSlIoO,', '551100') AS DECIMAL(38,2)) END) IS NULL OR abs(CASE WHEN regexp_full_match(translate(c.order_total_amount, 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(c.order_total_amount, 'sSlIoO,', '551100') AS DECIMAL(38,2)) END) >= 100000000), false) THEN 'bad_order_total' END, CASE WHEN coalesce(c.line AND (CASE c.order_status WHEN 'Open' THEN 1 WHEN 'Closed' THEN 2 WHEN 'Cancelled' THEN 3 WHEN 'Received' THEN 4 END) IS NULL, false) THEN 'bad_line_status' END, CASE WHEN coalesce(c.line AND ((CASE WHEN regexp_full_match(translate(c.order_line_amount, 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(c.order_line_amount, 'sSlIoO,', '551100') AS DECIMAL(38,2)) END) IS NULL OR abs(CASE WHEN regexp_full_match(translate(c.order_line_amount, 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(c.order_line_amount, 'sSlIoO,', '551100') AS DECIMAL(38,2)) END) >= 100000000), false) THEN 'bad_line_amount' END, CASE WHEN coalesce(coalesce(trim(replace(c.invoice_date, '/', '-'), ' ') <> '' AND (CASE WHEN regexp_matches(trim(replace(c.invoice_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(c.invoice_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(c.invoice_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(c.invoice_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(c.invoice_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(c.invoice_date, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END) IS NULL, false), false) THEN 'bad_invoice_date' END]) AS rule
  FROM c LEFT JOIN names nm ON c.supplier_name = nm.supplier_name LEFT JOIN heads hd ON substr(c.order_ref, 1, 10) = hd.order_ref)
WHERE rule IS NOT NULL
