-- Badge count per customer: quantity under locks live at ${as_of}.
SELECT a.id AS customer_id, CAST(coalesce(sum(k.quantity), 0) AS BIGINT) AS item_count
FROM accounts a
LEFT JOIN cart_locks k ON k.customer_id = a.id AND k.lock_expires_at > TIMESTAMP '${as_of}'
WHERE a.role = 'customer'
GROUP BY a.id
