-- Customers of each first week who order again in later weeks.
WITH o AS (
  SELECT customer_id, CAST(date_trunc('week', created_at) AS DATE) AS week, total_amount
  FROM shop_orders WHERE status <> 'cancelled' AND created_at IS NOT NULL
), f AS (
  SELECT customer_id, min(week) AS cohort_week FROM o GROUP BY ALL
), s AS (
  SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY ALL
), r AS (
  SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(DISTINCT coalesce(o.customer_id, -1)) AS buyers,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM o JOIN f ON f.customer_id IS NOT DISTINCT FROM o.customer_id GROUP BY ALL
)
SELECT cohort_week, weeks_later, cohort_size, buyers, revenue, buyers / cohort_size AS retention FROM r JOIN s USING (cohort_week)
