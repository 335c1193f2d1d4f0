-- Per seller after the expiry sweep at ${as_of}: active and low-stock products.
SELECT a.id AS seller_id,
       CAST(count(p.id) AS BIGINT) AS active_products,
       CAST(count(p.id) FILTER (WHERE p.stock <= 2 AND p.expires_at > TIMESTAMP '${as_of}') AS BIGINT) AS low_stock
FROM accounts a
LEFT JOIN products p ON p.seller_id = a.id AND p.is_active AND p.expires_at >= TIMESTAMP '${as_of}'
WHERE a.role = 'seller'
GROUP BY a.id
