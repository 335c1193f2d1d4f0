-- Soft deletes by the product's seller or any admin.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'product_deactivate'
)
SELECT r.request_id, r.product_id,
       CASE WHEN p.id IS NOT NULL AND (a.role = 'admin' OR (a.role = 'seller' AND p.seller_id = r.actor_id))
            THEN 'accepted' ELSE 'rejected' END AS outcome
FROM r LEFT JOIN accounts a ON a.id = r.actor_id LEFT JOIN products p ON p.id = r.product_id
