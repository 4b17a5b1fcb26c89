WITH gone AS (SELECT id FROM merchants WHERE status = 'rejected'),
gone_sales AS (SELECT id FROM invoices WHERE user_id IN (SELECT id FROM gone)),
gone_camps AS (SELECT id FROM campaigns WHERE user_id IN (SELECT id FROM gone))
SELECT 'merchants' AS table_name, (SELECT count(*) FROM merchants) AS rows_before, (SELECT count(*) FROM gone) AS rows_removed
UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM stores WHERE user_id IN (SELECT id FROM gone))
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products WHERE user_id IN (SELECT id FROM gone))
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM gone_camps)
UNION ALL SELECT 'staff', (SELECT count(*) FROM staff), (SELECT count(*) FROM staff WHERE user_id IN (SELECT id FROM gone))
UNION ALL SELECT 'expenses', (SELECT count(*) FROM expenses), (SELECT count(*) FROM expenses WHERE user_id IN (SELECT id FROM gone))
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM gone_sales)
UNION ALL SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines), (SELECT count(*) FROM invoice_lines WHERE sale_id IN (SELECT id FROM gone_sales))
UNION ALL SELECT 'store_reviews', (SELECT count(*) FROM store_reviews), (SELECT count(*) FROM store_reviews WHERE user_id IN (SELECT id FROM gone))
UNION ALL SELECT 'campaign_invitees', (SELECT count(*) FROM campaign_invitees), (SELECT count(*) FROM campaign_invitees WHERE campaign_id IN (SELECT id FROM gone_camps))
