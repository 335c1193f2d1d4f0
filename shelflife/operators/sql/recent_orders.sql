-- The ${k} newest orders of the summary.
WITH s AS (
  SELECT o.id AS order_id, o.created_at, o.total_amount, o.status, a.name AS customer_name,
         row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS rn
  FROM shop_orders o JOIN accounts a ON a.id = o.customer_id
  WHERE EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id)
)
SELECT order_id, created_at, total_amount, status, customer_name, CAST(rn AS INTEGER) AS position
FROM s WHERE rn <= ${k}
