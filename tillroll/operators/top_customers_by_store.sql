WITH inv AS (
  SELECT *, CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'guest-' || CAST(id AS VARCHAR)
                 ELSE lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END AS k
  FROM invoices
  WHERE location_id IS NOT NULL AND user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
lines AS (
  SELECT l.sale_id, coalesce(l.quantity, 0) AS q, l.amount - coalesce(p.buying_price, 0) * coalesce(l.quantity, 0) AS profit
  FROM invoice_lines l JOIN inv ON inv.id = l.sale_id
  LEFT JOIN products p ON p.id = l.product_id AND p.user_id = inv.user_id),
per_sale AS (SELECT sale_id, sum(q) AS q, sum(profit) AS profit FROM lines GROUP BY 1),
agg AS (
  SELECT inv.user_id, inv.location_id, inv.k, arg_min_null(inv.customer_name, inv.id) AS n, min(inv.id) AS first_id,
         sum(inv.amount) AS spend, sum(coalesce(ps.q, 0)) AS qty, sum(coalesce(ps.profit, 0)) AS profit, count(*) AS cnt,
         max(inv."timestamp") AS last
  FROM inv LEFT JOIN per_sale ps ON ps.sale_id = inv.id GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, location_id ORDER BY spend DESC, first_id) AS rank FROM agg)
SELECT user_id, location_id, CAST(rank AS INTEGER) AS rank, k AS customer_key,
       CASE WHEN n IS NULL OR n = '' THEN 'Walk-in Customer' ELSE n END AS name,
       CAST(spend AS DECIMAL(18,2)) AS total_spend, CAST(qty AS BIGINT) AS total_qty, CAST(profit AS DECIMAL(18,2)) AS total_profit,
       CAST(cnt AS BIGINT) AS purchases_count, strftime(last, '%Y-%m-%d %H:%M:%S') AS last_purchased
FROM r WHERE rank <= 10
