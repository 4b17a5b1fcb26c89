WITH items AS (
  SELECT sale_id, string_agg(item_name || ' (x' || coalesce(CAST(quantity AS VARCHAR), 'None') || ')', ', ' ORDER BY id) AS items
  FROM invoice_lines GROUP BY 1),
cnt AS (SELECT user_id, customer_email, count(*) AS n FROM invoices GROUP BY 1, 2)
SELECT i.id, i.campaign_id, i.customer_email, i.clicked, i.converted,
       CASE WHEN s.id IS NULL THEN 'N/A' WHEN s.customer_name IS NULL OR s.customer_name = '' THEN 'Valued Customer'
            ELSE s.customer_name END AS customer_name,
       CASE WHEN s.id IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE s.amount END AS sale_amount,
       CASE WHEN s.id IS NULL THEN 'N/A' ELSE coalesce(items.items, 'N/A') END AS items,
       s.id IS NOT NULL AND coalesce(cnt.n, 0) <= 1 AS is_new_customer
FROM campaign_invitees i JOIN campaigns c ON c.id = i.campaign_id
LEFT JOIN invoices s ON s.id = i.sale_id
LEFT JOIN items ON items.sale_id = s.id
LEFT JOIN cnt ON cnt.user_id = c.user_id AND cnt.customer_email = i.customer_email
