-- The ${k} newest orders of the summary (no status or text filter).
WITH l AS (
  SELECT order_id, count(*) AS item_count, sum(quantity) AS total_qty,
         string_agg(product_name, ', ' ORDER BY id) AS items
  FROM order_lines GROUP BY order_id
), s AS (
  SELECT o.id AS order_id, o.created_at, o.status, o.total_amount, o.delivery_name, o.delivery_phone,
         o.delivery_address, o.delivery_city, a.name AS customer_name, a.email AS customer_email, l.items,
         CAST(l.item_count AS BIGINT) AS item_count, CAST(l.total_qty AS BIGINT) AS total_qty,
         row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS rn
  FROM shop_orders o JOIN l ON l.order_id = o.id JOIN accounts a ON a.id = o.customer_id
)
SELECT order_id, created_at, status, total_amount, delivery_name, delivery_phone, delivery_address,
       delivery_city, customer_name, customer_email, items, item_count, total_qty,
       CAST(rn AS INTEGER) AS position
FROM s WHERE rn <= 200
