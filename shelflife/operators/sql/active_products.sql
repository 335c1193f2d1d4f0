-- Live products at ${as_of} with the time-decayed discount and price.
WITH p AS (
  SELECT p.*, c.name AS category_name, a.name AS seller_name,
         date_diff('second', TIMESTAMP '${as_of}', p.expires_at) AS seconds_left,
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
SELECT id, seller_id, category_id, name, description, base_price, stock, listed_at, expires_at,
       is_active, category_name, seller_name, seconds_left, discount_percent,
       CAST(round(base_price * (100 - discount_percent) * 0.01, 2) AS DECIMAL(10,2)) AS current_price
FROM d
