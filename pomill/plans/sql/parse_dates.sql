SELECT date_text, CASE WHEN regexp_matches(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END AS parsed, coalesce(trim(replace(date_text, '/', '-'), ' ') <> '' AND (CASE WHEN regexp_matches(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$') THEN TRY_CAST(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 3) || '-' || lpad(CAST((CASE WHEN regexp_full_match(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2), '[0-9]+') THEN CAST(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2) AS INTEGER) ELSE CASE lower(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 2)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END END) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(trim(replace(date_text, '/', '-'), ' '), '^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{4})$', 1), 2, '0') AS DATE) END) IS NULL, false) AS invalid FROM (
  SELECT order_date AS date_text FROM order_mgt UNION SELECT invoice_date FROM order_mgt) WHERE date_text IS NOT NULL
