SELECT c.user_id, c.id AS campaign_id, c.name,
       CAST(count(i.id) FILTER (WHERE i.clicked) AS BIGINT) AS clicks,
       CAST(count(i.id) FILTER (WHERE i.converted) AS BIGINT) AS conversions
FROM campaigns c LEFT JOIN campaign_invitees i ON i.campaign_id = c.id
WHERE c.user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
GROUP BY 1, 2, 3
