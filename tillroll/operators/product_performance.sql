WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
sold AS (
  SELECT i.user_id, l.product_id, sum(coalesce(l.quantity, 0)) AS units, sum(l.amount) AS revenue,
         arg_min(l.item_name, (l.sale_id, l.id)) AS first_item
  FROM invoice_lines l JOIN invoices i ON i.id = l.sale_id
  WHERE i.user_id IN (SELECT user_id FROM scope)
  GROUP BY 1, 2),
cat AS (SELECT * FROM products WHERE user_id IN (SELECT user_id FROM scope)),
r AS (
  SELECT coalesce(cat.user_id, sold.user_id) AS user_id, coalesce(cat.id, sold.product_id) AS product_id,
         cat.id IS NOT NULL AS in_catalogue,
         CASE WHEN cat.id IS NOT NULL THEN cat.name ELSE sold.first_item END AS name,
         CASE WHEN cat.id IS NOT NULL AND cat.sku IS NOT NULL AND cat.sku <> '' THEN cat.sku ELSE 'N/A' END AS sku,
         CASE WHEN cat.id IS NOT NULL THEN cat.stock ELSE 0 END AS stock,
         CASE WHEN cat.id IS NOT NULL THEN cat.price ELSE 0 END AS price,
         coalesce(sold.units, 0) AS units, coalesce(sold.revenue, 0) AS revenue
  FROM cat FULL OUTER JOIN sold ON cat.user_id = sold.user_id AND cat.id = sold.product_id)
SELECT user_id, product_id, in_catalogue, name, sku, CAST(stock AS INTEGER) AS stock,
       CAST(price AS DECIMAL(18,2)) AS price, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(sum(units) OVER (PARTITION BY user_id) AS BIGINT) AS merchant_units
FROM r
