WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
keys AS (
  SELECT user_id, lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS k, count(*) AS n
  FROM invoices WHERE customer_email IS NOT NULL AND customer_email <> ''
  GROUP BY 1, 2),
c AS (SELECT user_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS rep FROM keys GROUP BY 1),
j AS (SELECT scope.user_id, coalesce(customers, 0) AS customers, coalesce(rep, 0) AS rep FROM scope LEFT JOIN c USING (user_id))
SELECT user_id, CAST(customers AS BIGINT) AS customers, CAST(rep AS BIGINT) AS repeat_customers,
       CAST(CASE WHEN customers = 0 THEN 0 ELSE
         ((rep * 1000) // customers + CASE WHEN 2 * ((rep * 1000) % customers) > customers
              OR (2 * ((rep * 1000) % customers) = customers AND ((rep * 1000) // customers) % 2 = 1) THEN 1 ELSE 0 END)
       END / 10.0 AS DECIMAL(4,1)) AS retention_pct
FROM j
