-- Cart lines with a live lock at ${as_of} and the customer's default delivery details.
SELECT k.id AS cart_id, k.customer_id, k.product_id, p.name, c.name AS category_name, p.base_price,
       k.quantity, k.locked_price, k.lock_expires_at,
       CAST(k.locked_price * k.quantity AS DECIMAL(20,2)) AS line_total,
       coalesce(u.name, '') AS default_name, coalesce(u.phone, '') AS default_phone,
       coalesce(u.address, '') AS default_address
FROM cart_locks k
JOIN products p ON p.id = k.product_id
JOIN categories c ON c.id = p.category_id
JOIN accounts u ON u.id = k.customer_id
WHERE k.lock_expires_at > TIMESTAMP '${as_of}'
