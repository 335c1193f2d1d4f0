-- The second each armed alert's target discount is first reached.
WITH a AS (
  SELECT r.id AS alert_id, r.target_discount AS t, r.created_at, p.listed_at,
         date_diff('second', p.listed_at, p.expires_at) AS life
  FROM rush_alerts r
  JOIN products p ON p.id = r.product_id
  JOIN categories c ON c.id = p.category_id
  WHERE NOT r.triggered
), x AS (
  SELECT *, listed_at IS NULL OR life <= 0 AS no_life,
         CASE WHEN listed_at IS NULL OR life <= 0 THEN NULL
              WHEN t <= 0 THEN listed_at
              WHEN t <= 90 THEN listed_at + to_seconds(((2 * CAST(t AS BIGINT) - 1) * life + 179) // 180)
         END AS crossing_at
  FROM a
)
SELECT alert_id, t AS target_discount, crossing_at,
       CASE WHEN crossing_at IS NULL THEN CASE WHEN no_life AND t <= 90 THEN created_at END
            WHEN created_at IS NULL THEN crossing_at
            ELSE greatest(created_at, crossing_at) END AS fire_at
FROM x
