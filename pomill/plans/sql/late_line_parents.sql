WITH l AS (SELECT substr(order_ref, 1, 10) AS p FROM order_mgt_late WHERE length(order_ref) > 10),
c AS (SELECT p, (SELECT count(*) FROM order_mgt_late h WHERE h.order_ref = l.p AND length(h.order_ref) = 10 AND h.order_status IN ('Open','Closed','Cancelled','Received')) AS n_late,
              (SELECT count(*) FROM order_mgt h WHERE h.order_ref = l.p AND length(h.order_ref) = 10 AND h.order_status IN ('Open','Closed','Cancelled','Received')) AS n_early FROM l)
SELECT CASE WHEN n_late = 0 AND n_early = 0 THEN 'none' WHEN n_early = 0 THEN 'late' WHEN n_late = 0 THEN 'early' ELSE 'both' END AS parent,
       count(*) AS n_lines, count(*) FILTER (WHERE n_late + n_early > 1) AS n_ambiguous
FROM c GROUP BY 1
