-- The applicable stored price tier of each live product at ${as_of}.
WITH p AS (
  SELECT p.*, date_diff('second', TIMESTAMP '${as_of}', p.expires_at) AS seconds_left,
         date_diff('second', p.listed_at, p.expires_at) AS life,
         date_diff('second', p.listed_at, TIMESTAMP '${as_of}') AS elapsed
  FROM products p
  JOIN categories c ON c.id = p.category_id
  JOIN accounts a ON a.id = p.seller_id
  WHERE p.is_active AND p.expires_at > TIMESTAMP '${as_of}' AND p.stock > 0
), d AS (
  SELECT *, CAST(CASE WHEN listed_at IS NULL OR life = 0 THEN NULL
                      WHEN life < 0 THEN 90
                      ELSE greatest(0, least(90, (180 * elapsed + life) // (2 * life))) END AS INTEGER)
            AS discount_percent
  FROM p
), t AS (
  SELECT d.id, min(pt.hours_before_expiry) AS tier_hours
  FROM d JOIN price_tiers pt ON pt.product_id = d.id
  WHERE d.seconds_left <= CAST(pt.hours_before_expiry AS BIGINT) * 3600
  GROUP BY d.id
)
SELECT d.id, d.seconds_left,
       CAST(round(d.base_price * (100 - d.discount_percent) * 0.01, 2) AS DECIMAL(10,2)) AS current_price,
       t.tier_hours, pt.discount_pct AS tier_discount_pct,
       CAST(round(d.base_price * (100 - pt.discount_pct) * 0.01, 2) AS DECIMAL(10,2)) AS tier_price
FROM d LEFT JOIN t ON t.id = d.id
LEFT JOIN price_tiers pt ON pt.product_id = d.id AND pt.hours_before_expiry = t.tier_hours
