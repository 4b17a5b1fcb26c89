SELECT p.id AS product_id, p.user_id, p.location_id, s.name AS store_name, p.name, p.sku, p.stock, p.price,
       p.buying_price,
       CAST(row_number() OVER (PARTITION BY p.user_id, p.location_id ORDER BY p.id) AS INTEGER) AS rank
FROM products p LEFT JOIN stores s ON s.id = p.location_id
WHERE p.user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
