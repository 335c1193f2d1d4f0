-- Stored rows of each table of the snapshot, repeats included.
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM accounts
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'price_tiers', count(*) FROM price_tiers
UNION ALL SELECT 'cart_locks', count(*) FROM cart_locks
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'rush_alerts', count(*) FROM rush_alerts
UNION ALL SELECT 'order_tracking', count(*) FROM order_tracking
UNION ALL SELECT 'shop_requests', count(*) FROM shop_requests
