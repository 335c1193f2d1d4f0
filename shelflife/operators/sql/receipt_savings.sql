-- Savings against reconstructed list prices per order, never below zero.
WITH l AS (
  SELECT order_id,
         sum(CASE WHEN discount_pct IS NULL OR discount_pct <= 0 THEN CAST(unit_price AS DECIMAL(20,6))
                  WHEN discount_pct = 100 THEN NULL
                  ELSE CAST(CAST((CAST(unit_price * 100 AS BIGINT) * 100000000)
                                  // CAST((100 - discount_pct) * 100 AS BIGINT) AS DECIMAL(20,0))
                            * 0.000001 AS DECIMAL(20,6)) END * quantity) AS list_value
  FROM order_lines GROUP BY order_id
)
SELECT o.id AS order_id, o.total_amount,
       CAST(greatest(round(coalesce(l.list_value, 0) - o.total_amount, 2), 0) AS DECIMAL(20,2)) AS savings
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
