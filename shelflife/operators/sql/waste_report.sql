-- What listings expired by ${as_of} sold and wasted, per seller and category.
WITH sold AS (
  SELECT l.product_id, sum(l.quantity) AS units, sum(l.unit_price * l.quantity) AS money
  FROM order_lines l WHERE l.order_id IN (SELECT id FROM shop_orders WHERE status <> 'cancelled') GROUP BY l.product_id
), r AS (
  SELECT seller_id, category_id, CAST(count(*) AS BIGINT) AS listings, CAST(coalesce(sum(units), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(sum(money), 0) AS DECIMAL(20,2)) AS recovered, CAST(coalesce(sum(stock), 0) AS BIGINT) AS units_wasted,
         CAST(coalesce(sum(base_price * stock), 0) AS DECIMAL(20,2)) AS lost_value
  FROM products p LEFT JOIN sold s ON s.product_id = p.id WHERE expires_at < TIMESTAMP '${as_of}' GROUP BY ALL
)
SELECT *, CASE WHEN units_sold + units_wasted <> 0 THEN units_sold / (units_sold + units_wasted) END AS sell_through FROM r
