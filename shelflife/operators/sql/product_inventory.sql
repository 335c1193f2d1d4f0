-- Products still flagged active, with their stock status at ${as_of}.
SELECT p.id, p.seller_id, p.name, c.name AS category_name, a.name AS seller_name, p.base_price,
       p.stock, p.expires_at,
       CASE WHEN p.expires_at < TIMESTAMP '${as_of}' THEN 'Expired'
            WHEN p.stock = 0 THEN 'Out of Stock' ELSE 'Active' END AS status
FROM products p
JOIN categories c ON c.id = p.category_id
JOIN accounts a ON a.id = p.seller_id
WHERE p.is_active
