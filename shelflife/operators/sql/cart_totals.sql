-- Per customer cart summary over locks live at ${as_of}.
WITH s AS (
  SELECT k.customer_id,
         CAST(coalesce(sum(CASE WHEN k.lock_expires_at > TIMESTAMP '${as_of}' THEN k.locked_price * k.quantity END), 0)
              AS DECIMAL(20,2)) AS subtotal,
         CAST(coalesce(sum(CASE WHEN k.lock_expires_at > TIMESTAMP '${as_of}' THEN p.base_price * k.quantity END), 0)
              AS DECIMAL(20,2)) AS original_total,
         bool_or(NOT (k.lock_expires_at > TIMESTAMP '${as_of}')) AS has_expired
  FROM cart_locks k
  JOIN products p ON p.id = k.product_id
  JOIN categories c ON c.id = p.category_id
  GROUP BY k.customer_id
)
SELECT customer_id, subtotal, original_total,
       CAST(greatest(original_total - subtotal, 0) AS DECIMAL(20,2)) AS savings_cart,
       CAST(original_total - subtotal AS DECIMAL(20,2)) AS savings_checkout,
       has_expired, subtotal > 0 AS can_checkout
FROM s
