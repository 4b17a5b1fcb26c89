WITH scope AS (SELECT id AS user_id, business_name, industry, email FROM merchants WHERE status IS DISTINCT FROM 'pending'),
rev AS (SELECT user_id, sum(amount) AS s FROM invoices GROUP BY 1),
pay AS (SELECT user_id, sum(salary) AS s FROM staff WHERE status = 'Active' GROUP BY 1),
exp AS (SELECT user_id, sum(amount) AS s FROM expenses GROUP BY 1),
stk AS (SELECT user_id, sum(coalesce(stock, 0)) AS s FROM products GROUP BY 1),
rv AS (SELECT user_id, count(*) AS n, sum(rating) AS r FROM store_reviews GROUP BY 1),
keys AS (SELECT user_id, lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS k, count(*) AS n
         FROM invoices WHERE customer_email IS NOT NULL AND customer_email <> '' GROUP BY 1, 2),
ret AS (SELECT user_id, count(*) AS c, count(*) FILTER (WHERE n >= 2) AS rep FROM keys GROUP BY 1),
j AS (
  SELECT scope.*, coalesce(rev.s, 0) AS revenue, coalesce(pay.s, 0) + coalesce(exp.s, 0) AS spend, coalesce(stk.s, 0) AS stock,
         coalesce(rv.n, 0) AS n, rv.r AS r, coalesce(ret.c, 0) AS c, coalesce(ret.rep, 0) AS rep
  FROM scope LEFT JOIN rev USING (user_id) LEFT JOIN pay USING (user_id) LEFT JOIN exp USING (user_id)
  LEFT JOIN stk USING (user_id) LEFT JOIN rv USING (user_id) LEFT JOIN ret USING (user_id))
SELECT user_id, business_name, industry, email, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(spend AS DECIMAL(18,2)) AS spend, CAST(revenue - spend AS DECIMAL(18,2)) AS profit,
       CAST(stock AS BIGINT) AS stock_count, CAST(n AS BIGINT) AS reviews_count,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((r * 10) // n + CASE WHEN 2 * ((r * 10) % n) > n
            OR (2 * ((r * 10) % n) = n AND ((r * 10) // n) % 2 = 1) THEN 1 ELSE 0 END) END / 10.0 AS DECIMAL(3,1)) AS avg_rating,
       CAST(CASE WHEN c = 0 THEN 0 ELSE ((rep * 1000) // c + CASE WHEN 2 * ((rep * 1000) % c) > c
            OR (2 * ((rep * 1000) % c) = c AND ((rep * 1000) // c) % 2 = 1) THEN 1 ELSE 0 END) END / 10.0 AS DECIMAL(4,1)) AS retention
FROM j
