-- Per seller at ${as_of}: swept listings, stock figures after the sweep and sales figures.
WITH swept AS (
  SELECT seller_id, count(*) AS n FROM products
  WHERE is_active AND expires_at < TIMESTAMP '${as_of}' GROUP BY seller_id
), stock AS (
  SELECT seller_id, count(*) AS active_products,
         count(*) FILTER (WHERE stock <= 2 AND expires_at > TIMESTAMP '${as_of}') AS low_stock
  FROM products WHERE is_active AND expires_at >= TIMESTAMP '${as_of}' GROUP BY seller_id
), rev AS (
  SELECT p.seller_id, sum(l.unit_price * l.quantity) AS revenue
  FROM order_lines l JOIN products p ON p.id = l.product_id GROUP BY p.seller_id
), ord AS (
  SELECT p.seller_id, count(DISTINCT l.order_id) AS order_count
  FROM order_lines l JOIN products p ON p.id = l.product_id JOIN shop_orders s ON s.id = l.order_id
  GROUP BY p.seller_id
)
SELECT a.id AS seller_id, CAST(coalesce(swept.n, 0) AS BIGINT) AS deactivated_count,
       CAST(coalesce(stock.active_products, 0) AS BIGINT) AS active_products,
       CAST(coalesce(stock.low_stock, 0) AS BIGINT) AS low_stock,
       CAST(coalesce(rev.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(ord.order_count, 0) AS BIGINT) AS order_count
FROM accounts a
LEFT JOIN swept ON swept.seller_id = a.id LEFT JOIN stock ON stock.seller_id = a.id
LEFT JOIN rev ON rev.seller_id = a.id LEFT JOIN ord ON ord.seller_id = a.id
WHERE a.role = 'seller'
