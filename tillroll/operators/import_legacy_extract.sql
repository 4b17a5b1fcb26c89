WITH kept AS (
  SELECT 'invoices' AS table_name, id FROM legacy_invoices
  WHERE user_id IN (SELECT id FROM merchants) AND (location_id IS NULL OR location_id IN (SELECT id FROM stores))
  UNION ALL
  SELECT 'campaigns', id FROM legacy_campaigns WHERE user_id IN (SELECT id FROM merchants)),
numbered AS (
  SELECT table_name, id, row_number() OVER (PARTITION BY table_name ORDER BY id)
    + CASE table_name WHEN 'invoices' THEN (SELECT coalesce(max(id), 0) FROM invoices)
      ELSE (SELECT coalesce(max(id), 0) FROM campaigns) END AS new_id
  FROM kept)
SELECT a.table_name, a.id, n.new_id
FROM (SELECT 'invoices' AS table_name, id FROM legacy_invoices UNION ALL SELECT 'campaigns', id FROM legacy_campaigns) a
LEFT JOIN numbered n USING (table_name, id)
