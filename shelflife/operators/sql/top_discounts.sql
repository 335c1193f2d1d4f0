-- The ${k} most-discounted live products at ${as_of}.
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
), r AS (
  SELECT *, CAST(round(base_price * (100 - discount_percent) * 0.01, 2) AS DECIMAL(10,2)) AS current_price,
         row_number() OVER (ORDER BY discount_percent DESC NULLS LAST, id) AS rn
  FROM d
)
SELECT id, name, base_price, CAST(round(current_price, 0) AS DECIMAL(10,0)) AS price_rounded,
       discount_percent, CAST(round(CAST(seconds_left AS DECIMAL(20,0)) / 3600, 1) AS DECIMAL(10,1)) AS hours_left,
       CAST(rn AS INTEGER) AS position
FROM r WHERE rn <= ${k}
