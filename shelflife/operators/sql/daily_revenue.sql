-- Delivered orders per creation date in the ${days} days up to ${as_of}.
SELECT CAST(created_at AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM shop_orders
WHERE status = 'delivered' AND created_at > TIMESTAMP '${as_of}' - INTERVAL (${days}) DAY
  AND created_at <= TIMESTAMP '${as_of}'
GROUP BY 1
