WITH RECURSIVE
sales AS (SELECT id, user_id, customer_email AS email, customer_phone AS phone FROM invoices
  WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
told AS (
  SELECT 'sale' || id AS source, user_id, 'email' AS kind, email AS value FROM sales
  UNION ALL SELECT 'sale' || id, user_id, 'phone', phone FROM sales
  UNION ALL SELECT 'edit' || request_id, user_id, 'email', old_email FROM back_office_requests WHERE kind = 'customer_edit'
  UNION ALL SELECT 'edit' || request_id, user_id, 'email', email FROM back_office_requests WHERE kind = 'customer_edit'
  UNION ALL SELECT 'edit' || request_id, user_id, 'phone', phone FROM back_office_requests WHERE kind = 'customer_edit'),
trimmed AS (SELECT source, user_id, kind, regexp_replace(value, '^\s+|\s+$', '', 'g') AS value FROM told),
contacts AS (
  SELECT source, user_id || ' ' || kind || ' ' || CASE kind WHEN 'email' THEN lower(value) ELSE value END AS contact
  FROM trimmed WHERE lower(value) NOT IN ('', 'n/a', 'walkin@example.com')),
ties AS (SELECT DISTINCT a.contact AS one, b.contact AS other FROM contacts a JOIN contacts b USING (source)),
reached AS (
  SELECT one, other FROM ties
  UNION SELECT r.one, t.other FROM reached r JOIN ties t ON t.one = r.other),
owners AS (SELECT contact, s.id FROM contacts c JOIN sales s ON c.source = 'sale' || s.id),
first_sales AS (SELECT contact, min(id) AS id FROM owners GROUP BY 1),
customers AS (SELECT r.one AS contact, min(f.id) AS customer_id FROM reached r JOIN first_sales f ON f.contact = r.other GROUP BY 1)
SELECT s.id, s.user_id, coalesce(min(c.customer_id), s.id) AS customer_id
FROM sales s LEFT JOIN owners o ON o.id = s.id LEFT JOIN customers c ON c.contact = o.contact
GROUP BY s.id, s.user_id
