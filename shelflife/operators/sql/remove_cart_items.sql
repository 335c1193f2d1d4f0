-- Removals: the first request by the line's owner removes it; everything else is rejected.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'remove_item'
), o AS (
  SELECT r.request_id, r.cart_id, r.ts, coalesce(k.customer_id = r.actor_id, false) AS owns
  FROM r LEFT JOIN cart_locks k ON k.id = r.cart_id
)
SELECT request_id, cart_id,
       CASE WHEN owns AND row_number() OVER (PARTITION BY cart_id, owns ORDER BY ts, request_id) = 1
            THEN 'removed' ELSE 'rejected' END AS outcome
FROM o
