WITH m AS (SELECT * FROM merchants),
s AS (SELECT * FROM stores WHERE user_id IS NULL OR user_id IN (SELECT id FROM m)),
c AS (SELECT * FROM campaigns WHERE user_id IS NULL OR user_id IN (SELECT id FROM m)),
st AS (SELECT * FROM staff WHERE user_id IS NULL OR user_id IN (SELECT id FROM m)),
e AS (SELECT * FROM expenses WHERE user_id IS NULL OR user_id IN (SELECT id FROM m)),
p AS (SELECT * FROM products WHERE (user_id IS NULL OR user_id IN (SELECT id FROM m))
                               AND (location_id IS NULL OR location_id IN (SELECT id FROM s))),
i AS (SELECT * FROM invoices WHERE (user_id IS NULL OR user_id IN (SELECT id FROM m))
                               AND (location_id IS NULL OR location_id IN (SELECT id FROM s))),
r AS (SELECT * FROM store_reviews WHERE (user_id IS NULL OR user_id IN (SELECT id FROM m))
                                    AND (location_id IS NULL OR location_id IN (SELECT id FROM s))),
l AS (SELECT * FROM invoice_lines WHERE (sale_id IS NULL OR sale_id IN (SELECT id FROM i))
                                    AND (product_id IS NULL OR product_id IN (SELECT id FROM p))),
ci AS (SELECT * FROM campaign_invitees WHERE (campaign_id IS NULL OR campaign_id IN (SELECT id FROM c))
                                         AND (sale_id IS NULL OR sale_id IN (SELECT id FROM i)))
SELECT 'merchants' AS table_name, (SELECT count(*) FROM merchants) AS rows_before, (SELECT count(*) FROM m) AS rows_after
UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM s)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p)
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM c)
UNION ALL SELECT 'staff', (SELECT count(*) FROM staff), (SELECT count(*) FROM st)
UNION ALL SELECT 'expenses', (SELECT count(*) FROM expenses), (SELECT count(*) FROM e)
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM i)
UNION ALL SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines), (SELECT count(*) FROM l)
UNION ALL SELECT 'store_reviews', (SELECT count(*) FROM store_reviews), (SELECT count(*) FROM r)
UNION ALL SELECT 'campaign_invitees', (SELECT count(*) FROM campaign_invitees), (SELECT count(*) FROM ci)
