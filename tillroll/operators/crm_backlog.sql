SELECT id, user_id, customer_name, rating, comment, status, location_id, created_at,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank
FROM store_reviews WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
