WITH r AS (
  SELECT i.user_id, CASE WHEN i.location IS NULL OR i.location = '' THEN 'Online' ELSE i.location END AS label,
         sum(i.amount) AS revenue
  FROM invoices i WHERE i.user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
  GROUP BY 1, 2),
t AS (SELECT user_id, sum(revenue) AS total FROM r GROUP BY 1)
SELECT r.user_id, r.label, CAST(r.revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(r.revenue AS DOUBLE) * 100.0 / CAST(t.total AS DOUBLE) END AS share_pct
FROM r JOIN t USING (user_id)
