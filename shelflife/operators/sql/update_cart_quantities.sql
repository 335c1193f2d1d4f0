-- Quantity changes on owned lines with a live lock, within stock.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'set_quantity'
)
SELECT r.request_id, r.cart_id,
       CASE WHEN coalesce(a.role = 'customer' AND k.customer_id = r.actor_id AND k.lock_expires_at > r.ts
                          AND p.stock IS NOT NULL AND greatest(1, coalesce(r.quantity, 0)) <= p.stock, false)
            THEN 'updated' ELSE 'rejected' END AS outcome,
       CAST(greatest(1, coalesce(r.quantity, 0)) AS INTEGER) AS new_quantity
FROM r
LEFT JOIN accounts a ON a.id = r.actor_id
LEFT JOIN cart_locks k ON k.id = r.cart_id
LEFT JOIN products p ON p.id = k.product_id
