SELECT user_id, CAST("timestamp" AS DATE) AS day, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM invoices WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
