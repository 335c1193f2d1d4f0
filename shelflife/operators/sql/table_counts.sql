-- Smoke counts at ${as_of}.
SELECT 'users' AS measure, CAST(count(*) AS BIGINT) AS row_count FROM accounts
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'live_products', count(*) FROM products p JOIN categories c ON c.id = p.category_id
  JOIN accounts a ON a.id = p.seller_id
  WHERE p.is_active AND p.expires_at > TIMESTAMP '${as_of}' AND p.stock > 0
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'tracking', count(*) FROM order_tracking
