WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
sold AS (
  SELECT i.user_id, l.product_id, sum(coalesce(l.quantity, 0)) AS units, sum(l.amount) AS revenue,
         arg_min(l.item_name, (l.sale_id, l.id)) AS first_item, min((l.sale_id, l.id)) AS first_line
  FROM invoice_lines l JOIN invoices i ON i.id = l.sale_id
  WHERE i.user_id IN (SELECT user_id FROM scope)
  GROUP BY 1, 2),
cat AS (SELECT * FROM products WHERE user_id IN (SELECT user_id FROM scope)),
r AS (
  SELECT coalesce(cat.user_id, sold.user_id) AS user_id, coalesce(cat.id, sold.product_id) AS product_id,
         cat.id IS NOT NULL AS in_cat, CASE WHEN cat.id IS NOT NULL THEN cat.name ELSE sold.first_item END AS name,
         coalesce(sold.units, 0) AS units, coalesce(sold.revenue, 0) AS revenue, sold.first_line
  FROM cat FULL OUTER JOIN sold ON cat.user_id = sold.user_id AND cat.id = sold.product_id),
k AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY units DESC, CASE WHEN in_cat THEN 0 ELSE 1 END,
           CASE WHEN in_cat THEN product_id ELSE first_line[1] END, CASE WHEN in_cat THEN 0 ELSE first_line[2] END) AS rank
  FROM r)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, name, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM k WHERE rank <= 5
