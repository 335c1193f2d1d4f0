-- Each checkout request judged against the unchanged cart at its time.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'checkout'
), l AS (
  SELECT r.request_id, count(c.id) AS n, sum(k.locked_price * k.quantity) AS total
  FROM r JOIN cart_locks k ON k.customer_id = r.actor_id AND k.lock_expires_at > r.ts
  LEFT JOIN products p ON p.id = k.product_id LEFT JOIN categories c ON c.id = p.category_id
  GROUP BY r.request_id
), m AS (
  SELECT r.request_id, r.actor_id, coalesce(l.n, 0) AS n, CAST(coalesce(l.total, 0) AS DECIMAL(20,2)) AS total,
         list_filter([
           CASE WHEN coalesce(trim(r.delivery.name, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') = '' THEN 'name' END,
           CASE WHEN coalesce(trim(r.delivery.phone, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') = '' THEN 'phone' END,
           CASE WHEN coalesce(trim(r.delivery.address, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') = '' THEN 'address' END,
           CASE WHEN coalesce(trim(r.delivery.city, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') = '' THEN 'city' END],
           lambda x: x IS NOT NULL) AS missing
  FROM r LEFT JOIN l ON l.request_id = r.request_id
), v AS (
  SELECT *, CASE WHEN n = 0 THEN 'empty_cart' WHEN len(missing) > 0 THEN 'missing_fields'
                 WHEN NOT total > 0 THEN 'zero_total' END AS reason
  FROM m
)
SELECT request_id, actor_id, reason IS NULL AS valid, reason, missing, total FROM v
