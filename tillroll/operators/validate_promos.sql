WITH req AS (
  SELECT DISTINCT ON (request_id) request_id, ts, user_id, regexp_replace(promo_code, '^\s+|\s+$', '', 'g') AS code
  FROM checkout_requests WHERE channel = 'till' AND promo_code IS NOT NULL),
camp AS (
  SELECT user_id, coupon_code, arg_min(id, id) AS campaign_id FROM campaigns WHERE coupon_code IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT req.request_id, req.ts, c.* FROM req
  LEFT JOIN camp ON camp.user_id = req.user_id AND camp.coupon_code = req.code
  LEFT JOIN campaigns c ON c.id = camp.campaign_id
  WHERE req.code <> '')
SELECT request_id, id AS campaign_id,
       CASE WHEN id IS NULL THEN 'not_found' WHEN status = 'stopped' THEN 'stopped'
            WHEN ts < start_date THEN 'not_started' WHEN ts > end_date THEN 'expired' ELSE 'valid' END AS verdict,
       discount_type, discount_value
FROM j
