SELECT id, user_id, name, address, phone, email, manager,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY id) AS INTEGER) AS rank
FROM stores WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
