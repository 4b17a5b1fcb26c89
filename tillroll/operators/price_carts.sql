WITH req AS (SELECT DISTINCT ON (request_id) * FROM checkout_requests WHERE channel = 'till'),
lines AS (
  SELECT req.request_id, req.user_id, req.location_id, CAST(g.pos - 1 AS INTEGER) AS position,
         req.items[g.pos].product_id AS product_id, req.items[g.pos].quantity AS quantity
  FROM req, generate_series(1, len(req.items)) AS g(pos)),
j AS (
  SELECT lines.*, p.name AS item_name, p.price,
         (p.id IS NULL OR p.user_id <> lines.user_id OR lines.location_id IS NULL OR p.location_id <> lines.location_id) AS bad
  FROM lines LEFT JOIN products p ON p.id = lines.product_id),
ok AS (SELECT request_id FROM j GROUP BY 1 HAVING NOT bool_or(bad))
SELECT request_id, position, product_id, quantity, item_name, CAST(price * quantity AS DECIMAL(18,2)) AS amount
FROM j WHERE request_id IN (SELECT request_id FROM ok)
