SELECT c.user_id, i.customer_email,
       list({'campaign_name': c.name, 'coupon_code': c.coupon_code, 'clicked': i.clicked, 'converted': i.converted}
            ORDER BY i.id) AS campaigns
FROM campaign_invitees i JOIN campaigns c ON c.id = i.campaign_id
GROUP BY 1, 2
