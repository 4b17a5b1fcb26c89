WITH v AS (SELECT DISTINCT ON (request_id) * FROM promo_visits),
t AS (SELECT campaign_id, customer_email, min(id) AS target_id FROM campaign_invitees GROUP BY 1, 2),
ok AS (
  SELECT t.target_id, min(v.ts) AS first_click
  FROM v JOIN campaigns c ON c.id = v.campaign_id
  JOIN t ON t.campaign_id = v.campaign_id AND t.customer_email = lower(regexp_replace(v.email, '^\s+|\s+$', '', 'g'))
  WHERE c.status IS DISTINCT FROM 'stopped' AND (c.start_date IS NULL OR c.start_date <= v.ts)
    AND (c.end_date IS NULL OR v.ts <= c.end_date)
  GROUP BY 1)
SELECT i.id, i.campaign_id, i.customer_email,
       CASE WHEN ok.target_id IS NOT NULL THEN true ELSE i.clicked END AS clicked,
       CASE WHEN ok.target_id IS NOT NULL THEN coalesce(i.clicked_at, ok.first_click) ELSE i.clicked_at END AS clicked_at,
       i.converted, i.sale_id
FROM campaign_invitees i LEFT JOIN ok ON ok.target_id = i.id
