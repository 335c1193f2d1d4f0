-- Every alert with its product's display discount and countdown at ${as_of}.
WITH a AS (
  SELECT r.id AS alert_id, r.user_id, r.product_id, p.name, c.name AS category_name, r.target_discount,
         r.triggered AS stored, r.created_at,
         date_diff('second', TIMESTAMP '${as_of}', p.expires_at) AS s,
         date_diff('second', p.listed_at, p.expires_at) AS life,
         date_diff('second', p.listed_at, TIMESTAMP '${as_of}') AS elapsed, p.listed_at
  FROM rush_alerts r
  JOIN products p ON p.id = r.product_id
  JOIN categories c ON c.id = p.category_id
), d AS (
  SELECT *, CAST(CASE WHEN listed_at IS NULL OR life <= 0 THEN 90
                      ELSE greatest(0, least(90, (180 * elapsed + life) // (2 * life))) END AS INTEGER)
            AS current_discount
  FROM a
)
SELECT alert_id, user_id, product_id, name, category_name, target_discount, current_discount,
       CASE WHEN s <= 0 THEN 'Expired'
            WHEN s < 60 THEN printf('%ds left', s)
            WHEN s < 3600 THEN printf('%dm left', s // 60)
            WHEN s < 86400 THEN printf('%dh %dm left', s // 3600, (s % 3600) // 60)
            ELSE printf('%dd left', s // 86400) END AS countdown,
       stored OR current_discount >= target_discount AS triggered,
       (NOT stored) AND current_discount >= target_discount AS newly_fired,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, alert_id DESC) AS INTEGER)
         AS position
FROM d
