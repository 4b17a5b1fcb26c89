SELECT i.user_id,
       CASE WHEN i.location IS NULL OR i.location = '' THEN 'Online' ELSE i.location END AS label,
       CAST(sum(i.amount) AS DECIMAL(18,2)) AS revenue
FROM invoices i
WHERE i.user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
GROUP BY 1, 2
