-- Live price of every product at each hour from ${as_of} until ${week_end}.
WITH grid AS (
  SELECT g AS at_time
  FROM generate_series(TIMESTAMP '${as_of}', TIMESTAMP '${week_end}' - INTERVAL 1 MICROSECOND,
                       INTERVAL (${step_s}) SECOND) s(g)
), p AS (
  SELECT p.id, p.base_price, p.listed_at, p.expires_at, g.at_time,
         date_diff('second', g.at_time, p.expires_at) AS seconds_left,
         date_diff('second', p.listed_at, p.expires_at) AS life,
         date_diff('second', p.listed_at, g.at_time) AS elapsed
  FROM products p
  JOIN categories c ON c.id = p.category_id
  JOIN accounts a ON a.id = p.seller_id
  JOIN grid g ON p.expires_at > g.at_time
  WHERE p.is_active AND p.stock > 0
), d AS (
  SELECT *, CAST(CASE WHEN listed_at IS NULL OR life = 0 THEN NULL
                      WHEN life < 0 THEN 90
                      ELSE greatest(0, least(90, (180 * elapsed + life) // (2 * life))) END AS INTEGER)
            AS discount_percent
  FROM p
)
SELECT id AS product_id, at_time, seconds_left, discount_percent,
       CAST(round(base_price * (100 - discount_percent) * 0.01, 2) AS DECIMAL(10,2)) AS current_price
FROM d
