-- Order history per customer, newest first.
WITH l AS (
  SELECT order_id, count(*) AS item_count, sum(quantity) AS total_qty,
         string_agg(product_name, ', ' ORDER BY id) AS items
  FROM order_lines GROUP BY order_id
)
SELECT o.id AS order_id, o.customer_id, o.created_at, o.status, o.total_amount, o.delivery_address,
       o.delivery_city, l.items, CAST(l.item_count AS BIGINT) AS item_count,
       CAST(l.total_qty AS BIGINT) AS total_qty,
       CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at DESC NULLS LAST, o.id DESC)
            AS INTEGER) AS position
FROM shop_orders o JOIN l ON l.order_id = o.id
