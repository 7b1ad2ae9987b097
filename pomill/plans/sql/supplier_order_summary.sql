SELECT s.supplier_name, s.supp_contact_name, CASE length(s.supp_contact_1) WHEN 7 THEN substr(s.supp_contact_1, 1, 3) || '-' || substr(s.supp_contact_1, 4, 4) WHEN 8 THEN substr(s.supp_contact_1, 1, 4) || '-' || substr(s.supp_contact_1, 5, 4) END AS supp_contact_1, CASE length(s.supp_contact_2) WHEN 7 THEN substr(s.supp_contact_2, 1, 3) || '-' || substr(s.supp_contact_2, 4, 4) WHEN 8 THEN substr(s.supp_contact_2, 1, 4) || '-' || substr(s.supp_contact_2, 5, 4) END AS supp_contact_2,
       t.total_orders, t.order_total_amount
FROM po_suppliers s
JOIN (SELECT supplier_id, count(*) FILTER (WHERE regexp_matches(order_ref, '[0-9]')) AS total_orders,
             CAST(sum(order_total_amount) AS DECIMAL(20,2)) AS order_total_amount
      FROM purchase_orders WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31' GROUP BY supplier_id) t
  ON s.supplier_id = t.supplier_id
