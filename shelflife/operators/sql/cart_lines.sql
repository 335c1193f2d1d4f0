-- Every cart line with its lock timer at ${as_of}.
WITH l AS (
  SELECT k.id AS cart_id, k.customer_id, k.product_id, p.name, c.name AS category_name, p.base_price,
         p.expires_at, p.stock, k.quantity, k.locked_price, k.lock_expires_at,
         date_diff('second', TIMESTAMP '${as_of}', k.lock_expires_at) AS lock_sec
  FROM cart_locks k
  JOIN products p ON p.id = k.product_id
  JOIN categories c ON c.id = p.category_id
)
SELECT cart_id, customer_id, product_id, name, category_name, base_price, expires_at, stock, quantity,
       locked_price, lock_expires_at, lock_sec, lock_sec <= 0 AS expired,
       CAST(locked_price * quantity AS DECIMAL(20,2)) AS line_total,
       CASE WHEN lock_sec > 0 THEN (lock_sec + 59) // 60 END AS minutes_left,
       lock_sec > 0 AND lock_sec < 120 AS warning,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY cart_id DESC) AS INTEGER) AS position
FROM l
