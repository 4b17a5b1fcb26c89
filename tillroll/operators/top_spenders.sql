WITH inv AS (SELECT * FROM invoices WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
g AS (
  SELECT user_id,
         lower(regexp_replace(CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'walkin@example.com' ELSE customer_email END, '^\s+|\s+$', '', 'g')) AS email,
         CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'Walk-in Customer' ELSE customer_name END AS name,
         sum(amount) AS spend, min(id) AS first_id
  FROM inv GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY spend DESC, first_id) AS rank FROM g)
SELECT user_id, CAST(rank AS INTEGER) AS rank, email, name, CAST(spend AS DECIMAL(18,2)) AS spend FROM k WHERE rank <= 5
