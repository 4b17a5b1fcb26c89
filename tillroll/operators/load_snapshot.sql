SELECT 'merchants' AS table_name, (SELECT count(*) FROM merchants) AS rows_read, (SELECT count(*) FROM merchants) AS rows_written
UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM stores)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products)
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM campaigns)
UNION ALL SELECT 'staff', (SELECT count(*) FROM staff), (SELECT count(*) FROM staff)
UNION ALL SELECT 'expenses', (SELECT count(*) FROM expenses), (SELECT count(*) FROM expenses)
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM invoices)
UNION ALL SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines), (SELECT count(*) FROM invoice_lines)
UNION ALL SELECT 'store_reviews', (SELECT count(*) FROM store_reviews), (SELECT count(*) FROM store_reviews)
UNION ALL SELECT 'campaign_invitees', (SELECT count(*) FROM campaign_invitees), (SELECT count(*) FROM campaign_invitees)
UNION ALL SELECT 'checkout_requests', (SELECT count(*) FROM checkout_requests), (SELECT count(DISTINCT request_id) FROM checkout_requests)
UNION ALL SELECT 'promo_visits', (SELECT count(*) FROM promo_visits), (SELECT count(DISTINCT request_id) FROM promo_visits)
