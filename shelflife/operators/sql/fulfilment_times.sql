-- How long orders stay in each status, per seller with goods in them.
WITH log AS (
  SELECT order_id, id, changed_at, replace(lower(trim(status)), ' ', '_') AS status FROM order_tracking WHERE changed_at IS NOT NULL
), marked AS (
  SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, id) AS before FROM log
), stays AS (
  SELECT order_id, status, date_diff('second', changed_at, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, id)) AS s
  FROM marked WHERE before IS NULL OR before <> status
), owned AS (
  SELECT DISTINCT l.order_id, p.seller_id FROM order_lines l JOIN products p ON p.id = l.product_id
), r AS (
  SELECT seller_id, status, s, row_number() OVER (PARTITION BY seller_id, status ORDER BY s) AS rn,
         count(*) OVER (PARTITION BY seller_id, status) AS n
  FROM stays JOIN owned USING (order_id) WHERE s IS NOT NULL
)
SELECT seller_id, status, count(*) AS stays, min(s) FILTER (100 * rn >= 50 * n) AS median_s, min(s) FILTER (100 * rn >= 90 * n) AS p90_s
FROM r GROUP BY ALL
