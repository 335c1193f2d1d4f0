-- Alert removals by the requester's own snapshot alert id, or by product; the first removal of an alert wins.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'alert_remove'
), t AS (
  SELECT r.request_id, r.ts, CASE WHEN r.alert_id IS NOT NULL THEN a.id ELSE p.id END AS target
  FROM r
  LEFT JOIN rush_alerts a ON r.alert_id IS NOT NULL AND a.id = r.alert_id AND a.user_id = r.actor_id
  LEFT JOIN rush_alerts p ON r.alert_id IS NULL AND p.user_id = r.actor_id AND p.product_id = r.product_id
), w AS (
  SELECT *, target IS NOT NULL AND row_number() OVER (PARTITION BY target ORDER BY ts, request_id) = 1 AS removed
  FROM t
)
SELECT request_id, CASE WHEN removed THEN 'removed' ELSE 'rejected' END AS outcome,
       CASE WHEN removed THEN target END AS removed_alert_id
FROM w
