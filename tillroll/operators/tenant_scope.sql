SELECT id AS user_id, status FROM merchants WHERE status IS DISTINCT FROM 'pending'
