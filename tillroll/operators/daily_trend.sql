WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-12-26', DATE '2025-12-31', INTERVAL 1 DAY) g(d)),
rev AS (SELECT user_id, CAST("timestamp" AS DATE) AS day, sum(amount) AS s FROM invoices WHERE "timestamp" IS NOT NULL GROUP BY 1, 2),
exp AS (SELECT user_id, CAST("date" AS DATE) AS day, sum(amount) AS s FROM expenses WHERE "date" IS NOT NULL GROUP BY 1, 2),
pay AS (SELECT user_id, CAST(sum(salary) * 100 AS BIGINT) AS c FROM staff WHERE status = 'Active' GROUP BY 1),
spine AS (SELECT scope.user_id, days.day FROM scope, days)
SELECT spine.user_id, spine.day, strftime(spine.day, '%b %d') AS label,
       CAST(coalesce(rev.s, 0) AS DECIMAL(18,2)) AS revenue,
       CAST((CAST(coalesce(exp.s, 0) * 100 AS BIGINT)
             + coalesce(pay.c // 30 + CASE WHEN 2 * (pay.c % 30) > 30 OR (2 * (pay.c % 30) = 30 AND (pay.c // 30) % 2 = 1) THEN 1 ELSE 0 END, 0)
            ) / 100 AS DECIMAL(18,2)) AS spend
FROM spine LEFT JOIN rev USING (user_id, day) LEFT JOIN exp USING (user_id, day) LEFT JOIN pay USING (user_id)
