-- Distinct orders containing each seller's products, newest first per seller.
WITH pairs AS (
  SELECT DISTINCT p.seller_id, l.order_id
  FROM order_lines l JOIN products p ON p.id = l.product_id
)
SELECT s.seller_id, o.id AS order_id, o.created_at, o.status, o.total_amount, a.name AS customer_name,
       a.email AS customer_email,
       CAST(row_number() OVER (PARTITION BY s.seller_id ORDER BY o.created_at DESC NULLS LAST, o.id DESC)
            AS INTEGER) AS position
FROM pairs s JOIN shop_orders o ON o.id = s.order_id JOIN accounts a ON a.id = o.customer_id
