WITH inv AS (SELECT *, lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS k
             FROM invoices WHERE customer_email IS NOT NULL AND customer_email <> ''),
units AS (SELECT sale_id, sum(coalesce(quantity, 0)) AS u FROM invoice_lines GROUP BY 1),
s AS (SELECT user_id, k, count(*) AS n, sum(amount) AS spend, sum(coalesce(units.u, 0)) AS units, max("timestamp") AS last
      FROM inv LEFT JOIN units ON units.sale_id = inv.id GROUP BY 1, 2),
m AS (
  SELECT user_id, k, 'all' AS segment FROM s
  UNION ALL SELECT user_id, k, 'vip' FROM s WHERE n > 1 OR spend > 150
  UNION ALL SELECT user_id, k, 'inactive' FROM s WHERE last < TIMESTAMP '2025-12-26 12:00:00'
  UNION ALL SELECT user_id, k, 'high_volume' FROM s WHERE units > 5)
SELECT c.id AS campaign_id, m.k AS customer_email, false AS clicked, false AS converted
FROM campaigns c JOIN m ON m.user_id = c.user_id AND m.segment = c.segment
WHERE m.k NOT IN ('', 'n/a', 'walkin@example.com')
