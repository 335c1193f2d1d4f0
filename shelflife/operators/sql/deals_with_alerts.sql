-- Live deals at ${as_of} as customer ${user} sees them.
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
)
SELECT d.id, d.name, d.discount_percent,
       CAST(round(d.base_price * (100 - d.discount_percent) * 0.01, 2) AS DECIMAL(10,2)) AS current_price,
       d.seconds_left, r.id IS NOT NULL AS has_alert, r.target_discount AS alert_target
FROM d LEFT JOIN rush_alerts r ON r.product_id = d.id AND r.user_id = ${user}
