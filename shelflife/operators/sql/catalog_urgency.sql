-- Urgency classes of every product at ${as_of}.
WITH p AS (
  SELECT id,
         date_diff('second', TIMESTAMP '${as_of}', expires_at) AS s,
         date_diff('second', listed_at, expires_at) AS life,
         date_diff('second', listed_at, TIMESTAMP '${as_of}') AS elapsed,
         listed_at
  FROM products
), c AS (
  SELECT id, s,
         CAST(CASE WHEN listed_at IS NULL OR life <= 0 THEN 90
                   ELSE greatest(0, least(90, (180 * elapsed + life) // (2 * life))) END AS INTEGER) AS helper_discount,
         CAST(CASE WHEN listed_at IS NULL OR life <= 0 THEN 100
                   ELSE greatest(0, least(100, (200 * elapsed + life) // (2 * life))) END AS INTEGER) AS life_used_pct
  FROM p
)
SELECT id, s AS seconds_left, helper_discount, life_used_pct,
       CASE WHEN s < 3600 THEN 'red' WHEN s < 21600 THEN 'orange' ELSE 'green' END AS time_band,
       CASE WHEN helper_discount >= 60 THEN 'red' WHEN helper_discount >= 30 THEN 'orange' ELSE 'green' END AS discount_band,
       CASE WHEN s <= 0 THEN 'Expired'
            WHEN s < 60 THEN printf('%ds left', s)
            WHEN s < 3600 THEN printf('%dm left', s // 60)
            WHEN s < 86400 THEN printf('%dh %dm left', s // 3600, (s % 3600) // 60)
            ELSE printf('%dd left', s // 86400) END AS countdown
FROM c
