-- One-row platform report at ${as_of}.
SELECT
  (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM shop_orders WHERE status = 'delivered')
    AS total_revenue,
  (SELECT CAST(count(*) AS BIGINT) FROM shop_orders WHERE status = 'delivered') AS total_orders,
  (SELECT CAST(count(*) AS BIGINT) FROM accounts WHERE role = 'customer' AND is_active) AS active_customers,
  (SELECT CAST(count(*) AS BIGINT) FROM accounts WHERE role = 'seller' AND is_active) AS active_sellers,
  (SELECT CAST(count(*) AS BIGINT) FROM products p JOIN categories c ON c.id = p.category_id
     JOIN accounts a ON a.id = p.seller_id
   WHERE p.is_active AND p.expires_at > TIMESTAMP '${as_of}' AND p.stock > 0) AS live_products,
  (SELECT CAST(count(*) AS BIGINT) FROM products
   WHERE is_active AND expires_at < TIMESTAMP '${as_of}') AS expired_unsold
