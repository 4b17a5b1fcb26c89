WITH basket AS (
  SELECT DISTINCT i.user_id, i.id, l.product_id
  FROM invoices i JOIN invoice_lines l ON l.sale_id = i.id JOIN merchants m ON m.id = i.user_id
  WHERE m.status IS DISTINCT FROM 'pending'),
sold AS (SELECT user_id, product_id, count(*) n FROM basket GROUP BY ALL)
SELECT a.user_id, a.product_id, b.product_id, count(*), any_value(x.n), any_value(y.n)
FROM basket a JOIN basket b ON a.id = b.id AND a.product_id < b.product_id
JOIN sold x ON x.user_id = a.user_id AND x.product_id = a.product_id
JOIN sold y ON y.user_id = a.user_id AND y.product_id = b.product_id
GROUP BY a.user_id, a.product_id, b.product_id
