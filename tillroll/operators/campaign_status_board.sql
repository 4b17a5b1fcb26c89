SELECT id AS campaign_id, user_id, coupon_code,
       CASE WHEN status = 'stopped' THEN 'stopped'
            WHEN TIMESTAMP '2025-12-31 12:00:00' < start_date THEN 'not_started'
            WHEN TIMESTAMP '2025-12-31 12:00:00' > end_date THEN 'expired' ELSE 'valid' END AS verdict
FROM campaigns
