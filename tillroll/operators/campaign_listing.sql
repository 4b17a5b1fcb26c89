SELECT id, user_id, name, segment, channel, coupon_code, discount_type, discount_value, recipients_count, sent_at,
       start_date, end_date, status,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY sent_at DESC NULLS LAST, id) AS INTEGER) AS rank
FROM campaigns WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
