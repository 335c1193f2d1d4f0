-- Admin toggles: each accepted one flips the target, so the flag after a request is the parity of flips so far.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'toggle_user'
), j AS (
  SELECT r.request_id, r.target_user_id, r.ts, t.is_active AS was,
         coalesce(a.role = 'admin' AND t.id IS NOT NULL AND r.target_user_id <> r.actor_id, false) AS ok
  FROM r LEFT JOIN accounts a ON a.id = r.actor_id LEFT JOIN accounts t ON t.id = r.target_user_id
)
SELECT request_id, target_user_id, CASE WHEN ok THEN 'toggled' ELSE 'rejected' END AS outcome,
       CASE WHEN was IS NOT NULL THEN was <> (sum(CAST(ok AS INTEGER)) OVER (
           PARTITION BY target_user_id ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) % 2 = 1)
       END AS is_active_after
FROM j
