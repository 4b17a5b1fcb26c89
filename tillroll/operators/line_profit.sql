SELECT l.id AS line_id, l.sale_id, i.user_id, l.product_id, l.quantity, l.amount,
       CAST(coalesce(p.buying_price, 0) AS DECIMAL(18,2)) AS unit_cost,
       CAST(l.amount - coalesce(p.buying_price, 0) * coalesce(l.quantity, 0) AS DECIMAL(18,2)) AS profit
FROM invoice_lines l
JOIN invoices i ON i.id = l.sale_id
LEFT JOIN products p ON p.id = l.product_id AND p.user_id = i.user_id
