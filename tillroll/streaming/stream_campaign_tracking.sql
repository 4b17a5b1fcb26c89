WITH t AS (SELECT campaign_id, customer_email, min(id) AS target_id FROM campaign_invitees GROUP BY 1, 2),
v AS (SELECT DISTINCT ON (request_id) * FROM promo_visits),
clicks AS (
  SELECT t.target_id, min(v.ts) AS first_click
  FROM v JOIN campaigns c ON c.id = v.campaign_id
  JOIN t ON t.campaign_id = v.campaign_id AND t.customer_email = lower(regexp_replace(v.email, '^\s+|\s+$', '', 'g'))
  WHERE c.status IS DISTINCT FROM 'stopped' AND (c.start_date IS NULL OR c.start_date <= v.ts)
    AND (c.end_date IS NULL OR v.ts <= c.end_date)
  GROUP BY 1),
code AS (SELECT user_id, coupon_code, min(id) AS campaign_id FROM campaigns WHERE coupon_code IS NOT NULL GROUP BY 1, 2),
conv AS (
  SELECT t.target_id, arg_max(i.id, (coalesce(i."timestamp", TIMESTAMP '0001-01-01 00:00:00'), i.id)) AS sale_id
  FROM invoices i
  JOIN code ON code.user_id = i.user_id AND code.coupon_code = i.promo_code
  JOIN t ON t.campaign_id = code.campaign_id AND t.customer_email = lower(regexp_replace(i.customer_email, '^\s+|\s+$', '', 'g'))
  WHERE i.promo_code IS NOT NULL AND i.promo_code <> ''
  GROUP BY 1)
SELECT coalesce(clicks.target_id, conv.target_id) AS id, clicks.first_click AS first_click_at, conv.sale_id
FROM clicks FULL OUTER JOIN conv ON clicks.target_id = conv.target_id
