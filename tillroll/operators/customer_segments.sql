WITH inv AS (
  SELECT *, CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'guest-' || CAST(id AS VARCHAR)
                 ELSE lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END AS k
  FROM invoices WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
units AS (SELECT sale_id, sum(coalesce(quantity, 0)) AS u FROM invoice_lines GROUP BY 1),
s AS (
  SELECT user_id, k, count(*) AS n, sum(amount) AS spend, sum(coalesce(units.u, 0)) AS units, max("timestamp") AS last
  FROM inv LEFT JOIN units ON units.sale_id = inv.id GROUP BY 1, 2)
SELECT user_id, k AS customer_key, 'all' AS segment FROM s
UNION ALL SELECT user_id, k, 'vip' FROM s WHERE n > 1 OR spend > 150
UNION ALL SELECT user_id, k, 'inactive' FROM s WHERE last < TIMESTAMP '2025-12-26 12:00:00'
UNION ALL SELECT user_id, k, 'high_volume' FROM s WHERE units > 5
