-- The latest tracking status per order and whether the stored status agrees.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS changes
  FROM order_tracking
), l AS (
  SELECT order_id, status AS latest_status, changed_at AS latest_at, CAST(changes AS BIGINT) AS changes,
         replace(lower(trim(status)), ' ', '_') AS normalized
  FROM r WHERE rn = 1
)
SELECT l.order_id, l.latest_status, l.latest_at, l.changes, l.normalized, o.status AS stored_status,
       coalesce(l.normalized = o.status, false) AS agrees
FROM l LEFT JOIN shop_orders o ON o.id = l.order_id
