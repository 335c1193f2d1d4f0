-- Listings each seller loses to the expiry sweep at ${as_of}.
SELECT a.id AS seller_id, CAST(count(p.id) AS BIGINT) AS deactivated_count
FROM accounts a
LEFT JOIN products p ON p.seller_id = a.id AND p.is_active AND p.expires_at < TIMESTAMP '${as_of}'
WHERE a.role = 'seller'
GROUP BY a.id
