WITH valid AS (
  SELECT id, user_id FROM campaigns
  WHERE status IS DISTINCT FROM 'stopped'
    AND (start_date IS NULL OR start_date <= TIMESTAMP '2025-12-31 12:00:00')
    AND (end_date IS NULL OR end_date >= TIMESTAMP '2025-12-31 12:00:00'))
SELECT v.id AS campaign_id, p.id AS product_id, p.name, p.sku, p.stock, p.price, p.location_id, s.name AS store_name, p.image_path
FROM valid v JOIN products p ON p.user_id = v.user_id AND p.stock > 0
LEFT JOIN stores s ON s.id = p.location_id
