-- Line revenue by the product's current category, largest first.
WITH r AS (
  SELECT c.name AS category, CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
  FROM order_lines l JOIN products p ON p.id = l.product_id JOIN categories c ON c.id = p.category_id
  GROUP BY c.name
)
SELECT category, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS position
FROM r
