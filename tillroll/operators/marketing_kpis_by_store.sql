WITH inv AS (SELECT * FROM invoices
             WHERE location_id IS NOT NULL AND user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
prof AS (
  SELECT inv.user_id, inv.location_id, sum(l.amount - coalesce(p.buying_price, 0) * coalesce(l.quantity, 0)) AS profit
  FROM invoice_lines l JOIN inv ON inv.id = l.sale_id
  LEFT JOIN products p ON p.id = l.product_id AND p.user_id = inv.user_id GROUP BY 1, 2),
base AS (SELECT user_id, location_id, CAST(sum(amount) * 100 AS BIGINT) AS c, count(*) AS n,
                count(DISTINCT CASE WHEN customer_email IS NOT NULL AND customer_email <> ''
                               THEN lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END) AS customers
         FROM inv GROUP BY 1, 2),
cust AS (
  SELECT user_id, location_id, CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'guest-' || CAST(id AS VARCHAR)
                       ELSE lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END AS k,
         count(*) AS cnt, sum(amount) AS s
  FROM inv GROUP BY 1, 2, 3),
vip AS (SELECT user_id, location_id, count(*) FILTER (WHERE cnt > 1 OR s > 150) AS vips FROM cust GROUP BY 1, 2)
SELECT base.user_id, base.location_id, CAST(customers AS BIGINT) AS total_customers,
       CAST(sign(c) * (abs(c) // n + CASE WHEN 2 * (abs(c) % n) > n OR (2 * (abs(c) % n) = n AND (abs(c) // n) % 2 = 1)
                                   THEN 1 ELSE 0 END) / 100 AS DECIMAL(18,2)) AS avg_order_value,
       CAST(coalesce(prof.profit, 0) AS DECIMAL(18,2)) AS total_profit, CAST(coalesce(vips, 0) AS BIGINT) AS vip_count
FROM base LEFT JOIN prof USING (user_id, location_id) LEFT JOIN vip USING (user_id, location_id)
