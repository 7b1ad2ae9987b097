SELECT 'order_status' AS table_name, CAST(4 AS BIGINT) AS n_rows, CAST(NULL AS DECIMAL(38,2)) AS amount_total
UNION ALL SELECT 'invoice_status', 2, NULL
UNION ALL SELECT 'suppliers', count(*), NULL FROM (SELECT row_number() OVER (ORDER BY supplier_name, supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email) AS supplier_id, * FROM (SELECT DISTINCT nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email FROM order_mgt))
UNION ALL SELECT 'purchase_orders', count(*), CAST(sum(order_total_amount) AS DECIMAL(38,2)) FROM (WITH s AS (SELECT row_number() OVER (ORDER BY supplier_name, supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email) AS supplier_id, * FROM (SELECT DISTINCT nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email FROM order_mgt)),
n AS (SELECT supplier_name, count(*) AS c, min(supplier_id) AS id FROM s GROUP BY 1),
h AS (SELECT m.order_ref, nullif(m.order_description, '') AS order_description, CASE WHEN regexp_full_match(translate(nullif(m.order_total_amount, ''), 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(nullif(m.order_total_amount, ''), 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS order_total_amount,
             CASE WHEN n.c = 1 THEN n.id END AS supplier_id, CASE WHEN regexp_matches(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END AS order_date, CASE m.order_status WHEN 'Open' THEN 1 WHEN 'Closed' THEN 2 WHEN 'Cancelled' THEN 3 WHEN 'Received' THEN 4 END AS status_id
      FROM order_mgt m LEFT JOIN n ON nullif(m.supplier_name, '') = n.supplier_name
      WHERE length(m.order_ref) = 10 AND m.order_status IN ('Open','Closed','Cancelled','Received'))
SELECT row_number() OVER (ORDER BY order_ref, order_description, order_total_amount, supplier_id, order_date, status_id) AS order_id,
       order_ref, order_description, CAST(order_total_amount AS DECIMAL(10,2)) AS order_total_amount, supplier_id, order_date, CAST(status_id AS BIGINT) AS status_id
FROM h)
UNION ALL SELECT 'order_lines', count(*), CAST(sum(order_line_amount) AS DECIMAL(38,2)) FROM (WITH o AS (WITH s AS (SELECT row_number() OVER (ORDER BY supplier_name, supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email) AS supplier_id, * FROM (SELECT DISTINCT nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email FROM order_mgt)),
n AS (SELECT supplier_name, count(*) AS c, min(supplier_id) AS id FROM s GROUP BY 1),
h AS (SELECT m.order_ref, nullif(m.order_description, '') AS order_description, CASE WHEN regexp_full_match(translate(nullif(m.order_total_amount, ''), 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(nullif(m.order_total_amount, ''), 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS order_total_amount,
             CASE WHEN n.c = 1 THEN n.id END AS supplier_id, CASE WHEN regexp_matches(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END AS order_date, CASE m.order_status WHEN 'Open' THEN 1 WHEN 'Closed' THEN 2 WHEN 'Cancelled' THEN 3 WHEN 'Received' THEN 4 END AS status_id
      FROM order_mgt m LEFT JOIN n ON nullif(m.supplier_name, '') = n.supplier_name
      WHERE length(m.order_ref) = 10 AND m.order_status IN ('Open','Closed','Cancelled','Received'))
SELECT row_number() OVER (ORDER BY order_ref, order_description, order_total_amount, supplier_id, order_date, status_id) AS order_id,
       order_ref, order_description, CAST(order_total_amount AS DECIMAL(10,2)) AS order_total_amount, supplier_id, order_date, CAST(status_id AS BIGINT) AS status_id
FROM h),
p AS (SELECT order_ref, count(*) AS c, min(order_id) AS id FROM o GROUP BY 1),
l AS (SELECT m.order_ref AS order_line_ref, CASE WHEN p.c = 1 THEN p.id END AS order_id, nullif(m.order_description, '') AS order_description,
             CASE WHEN regexp_full_match(translate(nullif(m.order_line_amount, ''), 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(nullif(m.order_line_amount, ''), 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS order_line_amount, CASE m.order_status WHEN 'Open' THEN 1 WHEN 'Closed' THEN 2 WHEN 'Cancelled' THEN 3 WHEN 'Received' THEN 4 END AS status_id
      FROM order_mgt m LEFT JOIN p ON substr(m.order_ref, 1, 10) = p.order_ref WHERE length(m.order_ref) > 10)
SELECT row_number() OVER (ORDER BY order_line_ref, order_id, order_description, order_line_amount, status_id) AS order_line_id,
       order_id, order_description, CAST(order_line_amount AS DECIMAL(10,2)) AS order_line_amount, CAST(status_id AS BIGINT) AS status_id, order_line_ref
FROM l)
UNION ALL SELECT 'invoices', count(*), CAST(sum(invoice_amount) AS DECIMAL(38,2)) FROM (WITH l AS (WITH o AS (WITH s AS (SELECT row_number() OVER (ORDER BY supplier_name, supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email) AS supplier_id, * FROM (SELECT DISTINCT nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email FROM order_mgt)),
n AS (SELECT supplier_name, count(*) AS c, min(supplier_id) AS id FROM s GROUP BY 1),
h AS (SELECT m.order_ref, nullif(m.order_description, '') AS order_description, CASE WHEN regexp_full_match(translate(nullif(m.order_total_amount, ''), 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(nullif(m.order_total_amount, ''), 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS order_total_amount,
             CASE WHEN n.c = 1 THEN n.id END AS supplier_id, CASE WHEN regexp_matches(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(nullif(m.order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END AS order_date, CASE m.order_status WHEN 'Open' THEN 1 WHEN 'Closed' THEN 2 WHEN 'Cancelled' THEN 3 WHEN 'Received' THEN 4 END AS status_id
      FROM order_mgt m LEFT JOIN n ON nullif(m.supplier_name, '') = n.supplier_name
      WHERE length(m.order_ref) = 10 AND m.order_status IN ('Open','Closed','Cancelled','Received'))
SELECT row_number() OVER (ORDER BY order_ref, order_description, order_total_amount, supplier_id, order_date, status_id) AS order_id,
       order_ref, order_description, CAST(order_total_amount AS DECIMAL(10,2)) AS order_total_amount, supplier_id, order_date, CAST(status_id AS BIGINT) AS status_id
FROM h),
p AS (SELECT order_ref, count(*) AS c, min(order_id) AS id FROM o GROUP BY 1),
l AS (SELECT m.order_ref AS order_line_ref, CASE WHEN p.c = 1 THEN p.id END AS order_id, nullif(m.order_description, '') AS order_description,
             CASE WHEN regexp_full_match(translate(nullif(m.order_line_amount, ''), 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(nullif(m.order_line_amount, ''), 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS order_line_amount, CASE m.order_status WHEN 'Open' THEN 1 WHEN 'Closed' THEN 2 WHEN 'Cancelled' THEN 3 WHEN 'Received' THEN 4 END AS status_id
      FROM order_mgt m LEFT JOIN p ON substr(m.order_ref, 1, 10) = p.order_ref WHERE length(m.order_ref) > 10)
SELECT row_number() OVER (ORDER BY order_line_ref, order_id, order_description, order_line_amount, status_id) AS order_line_id,
       order_id, order_description, CAST(order_line_amount AS DECIMAL(10,2)) AS order_line_amount, CAST(status_id AS BIGINT) AS status_id, order_line_ref
FROM l),
last AS (SELECT order_line_ref, max(order_line_id) AS order_line_id FROM l GROUP BY 1),
i AS (SELECT nullif(m.invoice_reference, '') AS invoice_reference, CASE WHEN regexp_matches(trim(replace(nullif(m.invoice_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(nullif(m.invoice_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(nullif(m.invoice_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(nullif(m.invoice_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(nullif(m.invoice_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(nullif(m.invoice_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END AS invoice_date,
             CAST(CASE m.invoice_status WHEN 'Paid' THEN 1 WHEN 'Pending' THEN 2 END AS BIGINT) AS status_id,
             nullif(m.invoice_hold_reason, '') AS invoice_hold_reason, CASE WHEN regexp_full_match(translate(nullif(m.invoice_amount, ''), 'sSlIoO,', '551100'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(translate(nullif(m.invoice_amount, ''), 'sSlIoO,', '551100') AS DECIMAL(38,2)) END AS invoice_amount,
             nullif(m.invoice_description, '') AS invoice_description, last.order_line_id
      FROM order_mgt m JOIN last ON m.order_ref = last.order_line_ref)
SELECT row_number() OVER (ORDER BY order_line_id, invoice_reference, invoice_date, status_id, invoice_hold_reason, invoice_amount, invoice_description) AS invoice_id,
       invoice_reference, invoice_date, status_id, invoice_hold_reason, CAST(invoice_amount AS DECIMAL(10,2)) AS invoice_amount, invoice_description, order_line_id
FROM i)
