WITH inv AS (
  SELECT *, CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'guest-' || CAST(id AS VARCHAR)
                 ELSE lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) END AS k
  FROM invoices WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
first_line AS (SELECT sale_id, arg_min(item_name, id) AS item FROM invoice_lines GROUP BY 1),
latest AS (
  SELECT user_id, k, arg_max(id, ("timestamp", -id)) FILTER (WHERE "timestamp" IS NOT NULL) AS sale
  FROM inv GROUP BY 1, 2)
SELECT user_id, k AS customer_key,
       CASE WHEN k LIKE 'guest-%' THEN 'N/A' ELSE coalesce(f.item, 'N/A') END AS last_product
FROM latest LEFT JOIN first_line f ON f.sale_id = latest.sale
