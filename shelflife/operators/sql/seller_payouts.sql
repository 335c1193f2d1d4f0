-- Collected payments of delivered orders, split to the cent among the sellers of their goods.
WITH paid AS (
  SELECT id, order_id, paid_at, CAST(amount * 100 AS HUGEINT) AS cents FROM payments
  WHERE status = 'success' AND order_id IN (SELECT id FROM shop_orders WHERE status = 'delivered')
), v AS (
  SELECT l.order_id, p.seller_id, CAST(sum(l.unit_price * l.quantity) * 100 AS HUGEINT) AS value
  FROM order_lines l LEFT JOIN products p ON p.id = l.product_id GROUP BY ALL
), w AS (
  SELECT order_id, seller_id, value, sum(value) OVER (PARTITION BY order_id) AS whole FROM v
), s AS (
  SELECT paid.*, w.seller_id, coalesce(value, 1) AS value, CAST(coalesce(whole, 1) AS HUGEINT) AS whole
  FROM paid LEFT JOIN w ON w.order_id = paid.order_id AND w.whole > 0
), r AS (
  SELECT *, cents * value // whole AS share, row_number() OVER (PARTITION BY id ORDER BY cents * value % whole DESC, seller_id ASC NULLS LAST) AS rn,
         cents - sum(cents * value // whole) OVER (PARTITION BY id) AS spare
  FROM s
)
SELECT seller_id, CAST(date_trunc('month', paid_at) AS DATE) AS month, count(*) AS payments,
       CAST(sum(share + CASE WHEN rn <= spare THEN 1 ELSE 0 END) / 100 AS DECIMAL(20,2)) AS payout
FROM r GROUP BY ALL
