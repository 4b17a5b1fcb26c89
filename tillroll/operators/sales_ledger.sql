WITH l AS (
  SELECT sale_id, list({'id': id, 'product_id': product_id, 'quantity': quantity, 'amount': amount, 'item_name': item_name}
                       ORDER BY id) AS lines
  FROM invoice_lines GROUP BY 1)
SELECT i.id, i.user_id, i.location_id, i.amount, i.location, i.customer_name, i.customer_email, i.customer_phone,
       i.customer_address, i.promo_code, i."timestamp", coalesce(l.lines, []) AS lines,
       CAST(row_number() OVER (PARTITION BY i.user_id ORDER BY i."timestamp" DESC NULLS LAST, i.id DESC) AS INTEGER) AS rank
FROM invoices i LEFT JOIN l ON l.sale_id = i.id
WHERE i.user_id IN (SELECT id FROM merchants WHERE status IS DISTINCT FROM 'pending')
