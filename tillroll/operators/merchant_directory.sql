SELECT id AS user_id, email, business_name, industry, status, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank
FROM merchants
