WITH inv AS (
  SELECT *, CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'guest-' || CAST(id AS VARCHAR)
                 ELSE lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END AS k
  FROM invoices WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
lines AS (
  SELECT l.sale_id, l.product_id, coalesce(l.quantity, 0) AS q,
         l.amount - coalesce(p.buying_price, 0) * coalesce(l.quantity, 0) AS profit
  FROM invoice_lines l JOIN inv ON inv.id = l.sale_id
  LEFT JOIN products p ON p.id = l.product_id AND p.user_id = inv.user_id),
per_sale AS (SELECT sale_id, sum(q) AS q, sum(profit) AS profit FROM lines GROUP BY 1),
prods AS (
  SELECT inv.user_id, inv.k, list_sort(list(DISTINCT lines.product_id)) AS products
  FROM lines JOIN inv ON inv.id = lines.sale_id GROUP BY 1, 2),
agg AS (
  SELECT inv.user_id, inv.k, arg_min_null(inv.customer_name, inv.id) AS n, arg_min_null(inv.customer_email, inv.id) AS e,
         arg_min_null(inv.customer_phone, inv.id) AS ph, sum(inv.amount) AS spend, sum(coalesce(ps.q, 0)) AS qty,
         sum(coalesce(ps.profit, 0)) AS profit, count(*) AS cnt, max(inv."timestamp") AS last
  FROM inv LEFT JOIN per_sale ps ON ps.sale_id = inv.id GROUP BY 1, 2)
SELECT agg.user_id, agg.k AS customer_key,
       CASE WHEN n IS NULL OR n = '' THEN 'Walk-in Customer' ELSE n END AS name,
       CASE WHEN e IS NULL OR e = '' THEN 'N/A' ELSE e END AS email,
       CASE WHEN ph IS NULL OR ph = '' THEN 'N/A' ELSE ph END AS phone,
       CAST(spend AS DECIMAL(18,2)) AS total_spend, CAST(qty AS BIGINT) AS total_qty,
       CAST(profit AS DECIMAL(18,2)) AS total_profit, CAST(cnt AS BIGINT) AS purchases_count,
       last AS last_purchased, coalesce(prods.products, []) AS products
FROM agg LEFT JOIN prods ON prods.user_id = agg.user_id AND prods.k = agg.k
