SELECT id, user_id, name, role, salary, email, phone, status, created_at,
       coalesce(status = 'Active', false) AS counts_in_payroll,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY id) AS INTEGER) AS rank
FROM staff WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
