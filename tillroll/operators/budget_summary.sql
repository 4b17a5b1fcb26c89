WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
rev AS (SELECT user_id, sum(amount) AS s FROM invoices GROUP BY user_id),
pay AS (SELECT user_id, sum(salary) AS s FROM staff WHERE status = 'Active' GROUP BY user_id),
exp AS (SELECT user_id, sum(amount) AS s FROM expenses GROUP BY user_id)
SELECT scope.user_id,
       CAST(coalesce(rev.s, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(pay.s, 0) AS DECIMAL(18,2)) AS payroll_costs,
       CAST(coalesce(exp.s, 0) AS DECIMAL(18,2)) AS operating_expenses,
       CAST(coalesce(pay.s, 0) + coalesce(exp.s, 0) AS DECIMAL(18,2)) AS total_spend,
       CAST(coalesce(rev.s, 0) - coalesce(pay.s, 0) - coalesce(exp.s, 0) AS DECIMAL(18,2)) AS net_profit
FROM scope LEFT JOIN rev USING (user_id) LEFT JOIN pay USING (user_id) LEFT JOIN exp USING (user_id)
