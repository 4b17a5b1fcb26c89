SELECT id, user_id, category, amount, description, "date",
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY "date" DESC NULLS LAST, id) AS INTEGER) AS rank
FROM expenses WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
