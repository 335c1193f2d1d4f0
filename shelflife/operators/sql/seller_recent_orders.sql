-- Each seller's 5 newest orders with only their own item names.
WITH own AS (
  SELECT p.seller_id, l.order_id, string_agg(l.product_name, ', ' ORDER BY l.id) AS items
  FROM order_lines l JOIN products p ON p.id = l.product_id
  GROUP BY p.seller_id, l.order_id
), r AS (
  SELECT own.seller_id, o.id AS order_id, o.created_at, o.total_amount, o.status, own.items,
         row_number() OVER (PARTITION BY own.seller_id ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS rn
  FROM own JOIN shop_orders o ON o.id = own.order_id
)
SELECT seller_id, order_id, created_at, total_amount, status, items, CAST(rn AS INTEGER) AS position
FROM r WHERE rn <= 5
