-- Products plus one new row per insert request with a named listing, ids above the current maximum.
WITH r AS (
  SELECT * FROM (
    SELECT * FROM shop_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, lower(trim(kind)) NULLS FIRST, actor_id NULLS FIRST, ts, product_id NULLS FIRST, cart_id NULLS FIRST, order_id NULLS FIRST, alert_id NULLS FIRST, quantity NULLS FIRST, threshold NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, note NULLS FIRST, target_user_id NULLS FIRST, delivery NULLS FIRST, listing NULLS FIRST, signup NULLS FIRST) = 1
  ) WHERE lower(trim(kind)) = 'product_upsert'
), n AS (
  SELECT *, (SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY ts, request_id) AS new_id
  FROM r
  WHERE (product_id IS NULL OR product_id = 0) AND listing IS NOT NULL AND listing.name IS NOT NULL
    AND listing.category_id IS NOT NULL AND listing.base_price IS NOT NULL AND listing.expires_at IS NOT NULL
)
SELECT id, seller_id, category_id, name, description, base_price, stock, listed_at, expires_at, is_active FROM products
UNION ALL
SELECT new_id, coalesce(listing.seller_id, actor_id), listing.category_id, listing.name, listing.description,
       listing.base_price, coalesce(listing.stock, 0), ts, listing.expires_at, true
FROM n
