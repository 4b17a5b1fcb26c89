WITH p AS (
  SELECT user_id, id, name, CAST(coalesce(price, 0) * coalesce(stock, 0) AS DECIMAL(18,2)) AS value
  FROM products WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY value DESC, id) AS rank FROM p)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id AS product_id, name, value FROM k WHERE rank <= 5
