-- Expected sales of live listings from ${as_of} to expiry, at past rates per category and discount band.
WITH p AS (
  SELECT *, date_diff('second', listed_at, expires_at) AS life,
         greatest(0, least(date_diff('second', listed_at, expires_at), date_diff('second', listed_at, TIMESTAMP '${as_of}'))) AS shown
  FROM products WHERE listed_at < expires_at
), exposure AS (
  SELECT category_id, band, sum(
           least(shown, CASE WHEN band = 90 THEN life ELSE ((2 * band + 19) * life + 179) // 180 END)
           - least(shown, CASE WHEN band = 0 THEN 0 ELSE ((2 * band - 1) * life + 179) // 180 END)) AS s
  FROM p CROSS JOIN range(0, 100, 10) r(band) GROUP BY ALL
), sold AS (
  SELECT p.category_id, floor(l.discount_pct / 10) * 10 AS band, sum(l.quantity) AS units
  FROM order_lines l JOIN p ON p.id = l.product_id JOIN shop_orders o ON o.id = l.order_id
  WHERE l.discount_pct BETWEEN 0 AND 90 AND o.status <> 'cancelled' AND o.created_at < TIMESTAMP '${as_of}'
    AND o.created_at >= p.listed_at AND o.created_at < p.expires_at
  GROUP BY ALL
), rates AS (
  SELECT category_id, band, units * 3600 / s AS rate FROM exposure JOIN sold USING (category_id, band) WHERE s > 0
), live AS (
  SELECT p.*, row_number() OVER () AS n, date_diff('second', listed_at, expires_at) AS life,
         date_diff('second', listed_at, TIMESTAMP '${as_of}') AS since
  FROM products p JOIN categories c ON c.id = p.category_id JOIN accounts a ON a.id = p.seller_id
  WHERE p.is_active AND p.expires_at > TIMESTAMP '${as_of}' AND p.stock > 0
), ahead AS (
  SELECT n, band, category_id, CASE
           WHEN life < 0 THEN CASE WHEN band = 90 THEN life - since ELSE 0 END
           ELSE least(life, greatest(since, CASE WHEN band = 90 THEN life ELSE ((2 * band + 19) * life + 179) // 180 END))
                - CASE WHEN band = 0 THEN since ELSE least(life, greatest(since, ((2 * band - 1) * life + 179) // 180)) END
         END AS s
  FROM live CROSS JOIN range(0, 100, 10) r(band)
), sales AS (
  SELECT n, sum(s * coalesce(rate, 0) ORDER BY band) / 3600 AS units FROM ahead LEFT JOIN rates USING (category_id, band) GROUP BY n
), forecast AS (
  SELECT id, seller_id, stock, base_price,
         CASE WHEN listed_at IS NULL OR life = 0 THEN NULL ELSE greatest(0, least(stock, units)) END AS expected_units
  FROM live JOIN sales USING (n)
)
SELECT id AS product_id, seller_id, stock, expected_units, stock - expected_units AS unsold_units,
       (stock - expected_units) * CAST(base_price AS DOUBLE) AS value_at_risk
FROM forecast
