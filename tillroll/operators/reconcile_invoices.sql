WITH total AS (
  SELECT i.id, i.user_id, i.promo_code, i.amount,
    coalesce((SELECT sum(l.amount) FROM invoice_lines l WHERE l.sale_id = i.id), 0)::DECIMAL(18,2) AS line_total
  FROM invoices i),
due AS (
  SELECT t.*, c.id AS coupon, CASE
      WHEN c.discount_type = 'percentage' AND c.discount_value IS NOT NULL
        THEN round_even((line_total * (100 - c.discount_value))::DECIMAL(38,4) / 100, 2)
      WHEN c.discount_type = 'amount' AND c.discount_value IS NOT NULL THEN greatest(0, line_total - c.discount_value)
      ELSE line_total END AS expected
  FROM total t LEFT JOIN campaigns c
    ON c.user_id = t.user_id AND c.coupon_code = t.promo_code AND t.promo_code <> '')
SELECT id, user_id, promo_code, amount, line_total FROM due
GROUP BY ALL HAVING NOT bool_or(abs(amount - expected) <= 0.0100001)
