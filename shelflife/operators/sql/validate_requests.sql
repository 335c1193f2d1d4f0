-- The request log deduplicated (earliest received copy) with each request's first problem.
WITH c AS (
  SELECT *, lower(trim(kind)) AS k, count(*) OVER (PARTITION BY request_id) AS copies,
         row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) AS rn
  FROM shop_requests
)
SELECT request_id, k AS kind, ts, received_at, CAST(copies AS INTEGER) AS copies,
  CASE WHEN k NOT IN ('lock', 'set_quantity', 'remove_item', 'checkout', 'cancel', 'status_change',
                      'alert_set', 'alert_remove', 'product_upsert', 'product_deactivate', 'register',
                      'toggle_user') THEN 'unknown_kind'
       WHEN actor_id IS NULL AND k <> 'register' THEN 'missing_actor'
       WHEN (k = 'lock' AND product_id IS NULL)
         OR (k = 'set_quantity' AND (cart_id IS NULL OR quantity IS NULL))
         OR (k = 'remove_item' AND cart_id IS NULL)
         OR (k = 'checkout' AND delivery IS NULL)
         OR (k = 'cancel' AND order_id IS NULL)
         OR (k = 'status_change' AND (order_id IS NULL OR status IS NULL))
         OR (k = 'alert_set' AND (product_id IS NULL OR threshold IS NULL))
         OR (k = 'alert_remove' AND alert_id IS NULL AND product_id IS NULL)
         OR (k = 'product_upsert' AND listing IS NULL)
         OR (k = 'product_deactivate' AND product_id IS NULL)
         OR (k = 'register' AND signup IS NULL)
         OR (k = 'toggle_user' AND target_user_id IS NULL) THEN 'missing_field'
  END AS problem
FROM c WHERE rn = 1
