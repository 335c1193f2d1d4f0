-- Orders whose lines, payments and stored total don't add up.
WITH o AS (SELECT id AS order_id, max(status) AS status, max(total_amount) AS total_amount FROM shop_orders GROUP BY id),
l AS (SELECT order_id, count(*) AS lines, sum(unit_price * quantity) AS total FROM order_lines GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payments, sum(amount) AS total, list(coalesce(status, '')) AS states FROM payments GROUP BY order_id),
j AS (
  SELECT order_id, status, total_amount, coalesce(lines, 0) AS lines, coalesce(payments, 0) AS payments,
         CAST(coalesce(l.total, 0) AS DECIMAL(20,2)) AS lines_total, CAST(coalesce(p.total, 0) AS DECIMAL(20,2)) AS paid_total,
         coalesce(states, []) AS states
  FROM o FULL JOIN l USING (order_id) FULL JOIN p USING (order_id)
  WHERE order_id IS NOT NULL
), r AS (
  SELECT order_id, status, total_amount, lines_total, paid_total,
         CASE WHEN status IS NULL THEN ['no_order'] ELSE list_filter([
           CASE WHEN lines = 0 THEN 'no_lines' END,
           CASE WHEN lines > 0 AND lines_total <> total_amount THEN 'lines_differ' END,
           CASE WHEN payments = 0 THEN 'no_payment' END,
           CASE WHEN payments > 1 THEN 'several_payments' END,
           CASE WHEN payments > 0 AND paid_total <> total_amount THEN 'payment_differs' END,
           CASE WHEN len(list_filter(states, lambda s: CASE
                  WHEN status = 'delivered' THEN s <> 'success' WHEN status = 'cancelled' THEN s = 'success'
                  WHEN status IN ('pending', 'processing', 'out_for_delivery') THEN s <> 'pending' ELSE false END)) > 0
                THEN 'payment_status' END], lambda x: x IS NOT NULL) END AS problems
  FROM j
)
SELECT * FROM r WHERE len(problems) > 0
