-- Alerts that fire at ${as_of}: not yet triggered and the display discount reached the target.
WITH a AS (
  SELECT r.id AS alert_id, r.user_id, r.product_id, r.target_discount, r.triggered, p.listed_at,
         date_diff('second', p.listed_at, p.expires_at) AS life,
         date_diff('second', p.listed_at, TIMESTAMP '${as_of}') AS elapsed
  FROM rush_alerts r
  JOIN products p ON p.id = r.product_id
  JOIN categories c ON c.id = p.category_id
), d AS (
  SELECT *, CAST(CASE WHEN listed_at IS NULL OR life <= 0 THEN 90
                      ELSE greatest(0, least(90, (180 * elapsed + life) // (2 * life))) END AS INTEGER)
            AS current_discount
  FROM a
)
SELECT alert_id, user_id, product_id, target_discount, current_discount
FROM d WHERE NOT triggered AND current_discount >= target_discount
