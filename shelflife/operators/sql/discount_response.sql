-- Units sold per discount band against the seconds that listings stood in it until ${as_of}.
WITH p AS (
  SELECT *, date_diff('second', listed_at, expires_at) AS life,
         greatest(0, least(date_diff('second', listed_at, expires_at), date_diff('second', listed_at, TIMESTAMP '${as_of}'))) AS shown
  FROM products WHERE listed_at < expires_at
), b AS (
  SELECT category_id, CAST(band AS INTEGER) AS band,
         least(shown, CASE WHEN band = 90 THEN life ELSE ((2 * band + 19) * life + 179) // 180 END)
         - least(shown, CASE WHEN band = 0 THEN 0 ELSE ((2 * band - 1) * life + 179) // 180 END) AS s
  FROM p CROSS JOIN range(0, 100, 10) r(band)
), e AS (
  SELECT category_id, band, CAST(sum(s) AS BIGINT) AS exposure_s FROM b GROUP BY ALL HAVING sum(s) > 0
), sold AS (
  SELECT p.category_id, CAST(floor(l.discount_pct / 10) * 10 AS INTEGER) AS band,
         CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.unit_price * l.quantity) AS revenue
  FROM order_lines l JOIN p ON p.id = l.product_id JOIN shop_orders o ON o.id = l.order_id
  WHERE l.discount_pct BETWEEN 0 AND 90 AND o.status <> 'cancelled' AND o.created_at < TIMESTAMP '${as_of}'
    AND o.created_at >= p.listed_at AND o.created_at < p.expires_at
  GROUP BY ALL
)
SELECT category_id, band, coalesce(exposure_s, 0) AS exposure_s, coalesce(units, 0) AS units,
       CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue, coalesce(units, 0) * 3600 / exposure_s AS units_per_hour
FROM e FULL JOIN sold USING (category_id, band)
