-- Orders with lines and an existing customer, with their item list in line order.
WITH l AS (
  SELECT order_id, count(*) AS item_count, string_agg(product_name, ', ' ORDER BY id) AS items
  FROM order_lines GROUP BY order_id
)
SELECT o.id AS order_id, o.created_at, o.status, o.total_amount, o.delivery_name, o.delivery_phone,
       o.delivery_address, o.delivery_city, a.name AS customer_name, a.email AS customer_email,
       CAST(l.item_count AS BIGINT) AS item_count, l.items
FROM shop_orders o JOIN l ON l.order_id = o.id JOIN accounts a ON a.id = o.customer_id
