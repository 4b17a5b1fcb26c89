WITH inv AS (
  SELECT *, lower(regexp_replace(CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'walkin@example.com'
                                      ELSE customer_email END, '^\s+|\s+$', '', 'g')) AS k
  FROM invoices WHERE user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')),
per_sale AS (SELECT sale_id, count(*) AS n, arg_max(item_name, id) AS last_item FROM invoice_lines GROUP BY 1),
agg AS (
  SELECT user_id, k, arg_min_null(customer_name, id) AS n, arg_min_null(customer_email, id) AS e,
         arg_min_null(customer_phone, id) AS ph,
         arg_min(customer_address, id) FILTER (WHERE customer_address IS NOT NULL AND customer_address <> '') AS addr,
         sum(amount) AS spend, sum(coalesce(ps.n, 0)) AS lines, arg_max_null(ps.last_item, inv.id) AS last_item
  FROM inv LEFT JOIN per_sale ps ON ps.sale_id = inv.id GROUP BY 1, 2),
camps AS (
  SELECT c.user_id, i.customer_email,
         list({'campaign_name': c.name, 'coupon_code': c.coupon_code, 'clicked': i.clicked, 'converted': i.converted}
              ORDER BY i.id) AS campaigns
  FROM campaign_invitees i JOIN campaigns c ON c.id = i.campaign_id GROUP BY 1, 2)
SELECT agg.user_id, agg.k AS customer_key,
       CASE WHEN n IS NULL OR n = '' THEN 'Walk-in Customer' ELSE n END AS name,
       CASE WHEN e IS NULL OR e = '' THEN 'walkin@example.com' ELSE e END AS email,
       CASE WHEN ph IS NULL OR ph = '' THEN 'N/A' ELSE ph END AS phone,
       coalesce(addr, '') AS address, CAST(spend AS DECIMAL(18,2)) AS total_spend, CAST(lines AS BIGINT) AS purchases_count,
       coalesce(last_item, 'N/A') AS last_purchased, coalesce(camps.campaigns, []) AS campaigns
FROM agg LEFT JOIN camps ON camps.user_id = agg.user_id AND camps.customer_email = agg.k
