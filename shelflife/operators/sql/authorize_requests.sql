-- Allowed or denied, with the first failing reason, for requests that target a product or order.
WITH r AS (
  SELECT * EXCLUDE (kind), lower(trim(kind)) AS kind FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) IN ('product_deactivate', 'product_upsert', 'cancel', 'status_change')
), t AS (
  SELECT request_id, kind, actor_id,
         CASE WHEN kind IN ('product_deactivate', 'product_upsert') THEN 'product' ELSE 'order' END AS entity,
         CASE WHEN kind IN ('product_deactivate', 'product_upsert') THEN product_id ELSE order_id END AS entity_id
  FROM r
  WHERE kind IN ('product_deactivate', 'cancel', 'status_change') OR (kind = 'product_upsert' AND product_id > 0)
), owners AS (
  SELECT DISTINCT p.seller_id AS owner_id, l.order_id FROM order_lines l JOIN products p ON p.id = l.product_id
), j AS (
  SELECT t.*, a.role, p.seller_id AS product_owner, o.customer_id AS order_customer, w.owner_id IS NOT NULL AS seller_owns
  FROM t
  LEFT JOIN accounts a ON a.id = t.actor_id
  LEFT JOIN products p ON t.entity = 'product' AND p.id = t.entity_id
  LEFT JOIN shop_orders o ON t.entity = 'order' AND o.id = t.entity_id
  LEFT JOIN owners w ON t.entity = 'order' AND w.order_id = t.entity_id AND w.owner_id = t.actor_id
), d AS (
  SELECT *, CASE
      WHEN actor_id IS NULL OR role IS NULL THEN 'unknown_actor'
      WHEN (entity = 'product' AND product_owner IS NULL) OR (entity = 'order' AND order_customer IS NULL) THEN 'not_found'
      WHEN role = 'admin' OR (role = 'seller' AND entity = 'product' AND product_owner = actor_id)
        OR (role = 'seller' AND entity = 'order' AND seller_owns)
        OR (role = 'customer' AND entity = 'order' AND order_customer = actor_id) THEN 'ok'
      ELSE 'not_owner' END AS reason
  FROM j
)
SELECT request_id, kind, actor_id, entity, entity_id, reason = 'ok' AS allowed, reason FROM d
