WITH valid AS (
  SELECT * FROM campaigns
  WHERE status IS DISTINCT FROM 'stopped'
    AND (start_date IS NULL OR start_date <= TIMESTAMP '2025-12-31 12:00:00')
    AND (end_date IS NULL OR end_date >= TIMESTAMP '2025-12-31 12:00:00')),
st AS (SELECT user_id, list({'id': id, 'name': name, 'address': address} ORDER BY id) AS stores FROM stores GROUP BY 1),
pr AS (SELECT user_id, list({'id': id, 'name': name, 'sku': sku, 'stock': stock, 'price': price, 'location_id': location_id,
                             'image_path': image_path} ORDER BY id) AS products
       FROM products WHERE stock > 0 GROUP BY 1)
SELECT v.id AS campaign_id, m.business_name, v.name AS campaign_name, v.coupon_code, v.discount_type, v.discount_value,
       coalesce(st.stores, []) AS stores, coalesce(pr.products, []) AS products
FROM valid v LEFT JOIN merchants m ON m.id = v.user_id LEFT JOIN st ON st.user_id = v.user_id
LEFT JOIN pr ON pr.user_id = v.user_id
