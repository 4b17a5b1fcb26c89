WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
inv AS (SELECT * FROM invoices WHERE user_id IN (SELECT user_id FROM scope)),
prof AS (
  SELECT inv.user_id, sum(l.amount - coalesce(p.buying_price, 0) * coalesce(l.quantity, 0)) AS profit
  FROM invoice_lines l JOIN inv ON inv.id = l.sale_id
  LEFT JOIN products p ON p.id = l.product_id AND p.user_id = inv.user_id GROUP BY 1),
base AS (SELECT user_id, sum(amount) AS spend, count(*) AS n,
                count(DISTINCT CASE WHEN customer_email IS NOT NULL AND customer_email <> ''
                               THEN lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END) AS customers
         FROM inv GROUP BY 1),
cust AS (
  SELECT user_id, CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'guest-' || CAST(id AS VARCHAR)
                       ELSE lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END AS k,
         count(*) AS c, sum(amount) AS s
  FROM inv GROUP BY 1, 2),
vip AS (SELECT user_id, count(*) FILTER (WHERE c > 1 OR s > 150) AS vips FROM cust GROUP BY 1),
cents AS (SELECT user_id, CAST(spend * 100 AS BIGINT) AS c, n, customers FROM base)
SELECT scope.user_id, CAST(coalesce(customers, 0) AS BIGINT) AS total_customers,
       CAST(coalesce(sign(c) * (abs(c) // n + CASE WHEN 2 * (abs(c) % n) > n OR (2 * (abs(c) % n) = n AND (abs(c) // n) % 2 = 1)
                                        THEN 1 ELSE 0 END), 0) / 100 AS DECIMAL(18,2)) AS avg_order_value,
       CAST(coalesce(prof.profit, 0) AS DECIMAL(18,2)) AS total_profit,
       CAST(coalesce(vips, 0) AS BIGINT) AS vip_count
FROM scope LEFT JOIN cents USING (user_id) LEFT JOIN prof USING (user_id) LEFT JOIN vip USING (user_id)
