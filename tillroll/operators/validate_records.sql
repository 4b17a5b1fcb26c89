WITH dup AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM merchants
  WHERE email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1 HAVING count(*) > 1),
r AS (
  SELECT 'merchants' AS table_name, id, [
    CASE WHEN email IS NULL OR regexp_replace(email, '^\s+|\s+$', '', 'g') = '' THEN 'blank_email' END,
    CASE WHEN business_name IS NULL OR regexp_replace(business_name, '^\s+|\s+$', '', 'g') = '' THEN 'blank_business_name' END,
    CASE WHEN industry IS NULL OR regexp_replace(industry, '^\s+|\s+$', '', 'g') = '' THEN 'blank_industry' END,
    CASE WHEN email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
          AND NOT regexp_matches(regexp_replace(email, '^\s+|\s+$', '', 'g'), '^[^@\s]+@[^@\s]*\.[^@\s]*$') THEN 'bad_email' END,
    CASE WHEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) IN (SELECT k FROM dup) THEN 'dup_email' END] AS codes
  FROM merchants
  UNION ALL SELECT 'stores', id, [CASE WHEN name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 'blank_name' END] FROM stores
  UNION ALL SELECT 'products', id, [
    CASE WHEN name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 'blank_name' END,
    CASE WHEN stock < 0 THEN 'negative_stock' END, CASE WHEN price < 0 THEN 'negative_price' END,
    CASE WHEN buying_price < 0 THEN 'negative_buying_price' END] FROM products
  UNION ALL SELECT 'staff', id, [
    CASE WHEN name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 'blank_name' END,
    CASE WHEN role IS NULL OR regexp_replace(role, '^\s+|\s+$', '', 'g') = '' THEN 'blank_role' END,
    CASE WHEN salary < 0 THEN 'negative_salary' END] FROM staff
  UNION ALL SELECT 'store_reviews', id, [
    CASE WHEN customer_name IS NULL OR regexp_replace(customer_name, '^\s+|\s+$', '', 'g') = '' THEN 'blank_customer_name' END,
    CASE WHEN rating < 1 OR rating > 5 THEN 'bad_rating' END] FROM store_reviews
  UNION ALL SELECT 'expenses', id, [
    CASE WHEN category IS NULL OR regexp_replace(category, '^\s+|\s+$', '', 'g') = '' THEN 'blank_category' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END] FROM expenses
  UNION ALL SELECT 'invoice_lines', id, [CASE WHEN quantity < 1 THEN 'bad_quantity' END, CASE WHEN amount < 0 THEN 'negative_amount' END]
  FROM invoice_lines)
SELECT table_name, id, list_sort(list_distinct(list_filter(codes, lambda c: c IS NOT NULL))) AS reasons
FROM r WHERE len(list_filter(codes, lambda c: c IS NOT NULL)) > 0
