WITH scope AS (SELECT id AS user_id FROM merchants WHERE status IS DISTINCT FROM 'pending'),
l AS (
  SELECT i.user_id, l.*, coalesce(p.buying_price, 0) AS cost, p.id IS NOT NULL AS known, p.sku AS cat_sku
  FROM invoice_lines l JOIN invoices i ON i.id = l.sale_id
  LEFT JOIN products p ON p.id = l.product_id AND p.user_id = i.user_id
  WHERE i.user_id IN (SELECT user_id FROM scope)),
s AS (
  SELECT user_id, product_id, sum(coalesce(quantity, 0)) AS units, sum(amount) AS revenue,
         sum(amount - cost * coalesce(quantity, 0)) AS profit, arg_min(item_name, (sale_id, id)) AS name,
         min((sale_id, id)) AS first_line, bool_or(known) AS known, any_value(cat_sku) AS cat_sku
  FROM l GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY units DESC, first_line) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, name,
       CASE WHEN known THEN cat_sku ELSE 'N/A' END AS sku, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(profit AS DECIMAL(18,2)) AS profit
FROM k WHERE rank <= 10
