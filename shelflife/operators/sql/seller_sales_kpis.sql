-- Per seller: revenue of their own lines and distinct existing orders with them.
WITH r AS (
  SELECT p.seller_id, sum(l.unit_price * l.quantity) AS revenue
  FROM order_lines l JOIN products p ON p.id = l.product_id GROUP BY p.seller_id
), o AS (
  SELECT p.seller_id, count(DISTINCT l.order_id) AS order_count
  FROM order_lines l JOIN products p ON p.id = l.product_id JOIN shop_orders s ON s.id = l.order_id
  GROUP BY p.seller_id
)
SELECT a.id AS seller_id, CAST(coalesce(r.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count
FROM accounts a LEFT JOIN r ON r.seller_id = a.id LEFT JOIN o ON o.seller_id = a.id
WHERE a.role = 'seller'
