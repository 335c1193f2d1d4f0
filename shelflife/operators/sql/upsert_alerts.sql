-- Alert sets: valid ones upsert on (customer, product); a pair's first valid set creates it unless the snapshot has it.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'alert_set'
), j AS (
  SELECT r.request_id, r.ts, r.actor_id AS user_id, r.product_id, e.id AS existing_id,
         coalesce(a.role = 'customer' AND r.threshold BETWEEN 10 AND 90 AND p.id IS NOT NULL, false) AS ok
  FROM r
  LEFT JOIN accounts a ON a.id = r.actor_id
  LEFT JOIN products p ON p.id = r.product_id
  LEFT JOIN rush_alerts e ON e.user_id = r.actor_id AND e.product_id = r.product_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY ok, user_id, product_id ORDER BY ts, request_id) AS nth FROM j
), n AS (
  SELECT user_id, product_id,
         (SELECT coalesce(max(id), 0) FROM rush_alerts) + row_number() OVER (ORDER BY ts, request_id) AS new_id
  FROM k WHERE ok AND existing_id IS NULL AND nth = 1
)
SELECT k.request_id,
       CASE WHEN NOT k.ok THEN 'rejected' WHEN k.existing_id IS NULL AND k.nth = 1 THEN 'created'
            ELSE 'updated' END AS outcome,
       CASE WHEN k.ok THEN coalesce(k.existing_id, n.new_id) END AS alert_id
FROM k LEFT JOIN n ON n.user_id = k.user_id AND n.product_id = k.product_id
