WITH h AS (SELECT nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name, nullif(supp_address, '') AS supp_address, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[1], ' ', ''), '.', ''), '') AS supp_contact_1, nullif(replace(replace(list_filter(string_split(CASE WHEN strlen(nullif(supp_contact_number, '')) > 50 THEN 'INVALID CONTACT' ELSE translate(nullif(supp_contact_number, ''), 'sSlIoO', '551100') END, ','), lambda p: p <> '')[2], ' ', ''), '.', ''), '') AS supp_contact_2, nullif(supp_email, '') AS supp_email,
       CASE WHEN regexp_matches(trim(replace(nullif(order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(nullif(order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(nullif(order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(nullif(order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(nullif(order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(nullif(order_date, ''), '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END AS order_date
FROM (SELECT * FROM order_mgt UNION ALL SELECT * FROM order_mgt_late) WHERE length(order_ref) = 10 AND order_status IN ('Open','Closed','Cancelled','Received')),
c AS (SELECT *, count(*) AS n FROM h WHERE supplier_name IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
d AS (SELECT *, sum(n) OVER (PARTITION BY supplier_name, order_date) AS n_day FROM c
      QUALIFY row_number() OVER (PARTITION BY supplier_name, order_date ORDER BY n DESC, supp_contact_name NULLS LAST, supp_address NULLS LAST, supp_contact_1 NULLS LAST, supp_contact_2 NULLS LAST, supp_email NULLS LAST) = 1),
r AS (SELECT *, row(supp_contact_name, supp_address, supp_contact_1, supp_contact_2, supp_email) AS record FROM d),
b AS (SELECT *, CASE WHEN lag(order_date) OVER w IS NULL OR record IS DISTINCT FROM lag(record) OVER w THEN 1 ELSE 0 END AS begins FROM r WINDOW w AS (PARTITION BY supplier_name ORDER BY order_date)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY supplier_name ORDER BY order_date) AS version FROM b)
SELECT supplier_name, min(order_date) AS valid_from, CAST(lead(min(order_date)) OVER (PARTITION BY supplier_name ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to,
       any_value(supp_contact_name), any_value(supp_address), any_value(supp_contact_1), any_value(supp_contact_2), any_value(supp_email), CAST(sum(n_day) AS BIGINT) AS n_orders
FROM v GROUP BY supplier_name, version
