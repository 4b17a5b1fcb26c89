WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
months AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2025-07-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(d)),
exp AS (SELECT user_id, CAST(date_trunc('month', "date") AS DATE) AS month, sum(amount) AS s FROM expenses WHERE "date" IS NOT NULL GROUP BY 1, 2),
pay AS (SELECT user_id, sum(salary) AS s FROM staff WHERE status = 'Active' GROUP BY 1),
spine AS (SELECT scope.user_id, months.month FROM scope, months)
SELECT spine.user_id, spine.month, strftime(spine.month, '%b %Y') AS label,
       CAST(coalesce(exp.s, 0) + coalesce(pay.s, 0) AS DECIMAL(18,2)) AS spend
FROM spine LEFT JOIN exp USING (user_id, month) LEFT JOIN pay USING (user_id)
