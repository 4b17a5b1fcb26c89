WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
pay AS (SELECT user_id, 'Payroll' AS category, sum(salary) AS amount FROM staff WHERE status = 'Active' GROUP BY user_id HAVING sum(salary) > 0),
rows_ AS (SELECT user_id, category, amount FROM expenses UNION ALL SELECT user_id, category, amount FROM pay)
SELECT user_id, category, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM rows_ WHERE user_id IN (SELECT user_id FROM scope)
GROUP BY 1, 2
