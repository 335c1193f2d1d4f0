-- Every order line with category, line total and reconstructed list price.
WITH l AS (
  SELECT l.*, c.name AS category_name,
         CASE WHEN l.discount_pct IS NULL OR l.discount_pct <= 0 THEN CAST(l.unit_price AS DECIMAL(20,6))
              WHEN l.discount_pct = 100 THEN NULL
              ELSE CAST(CAST((CAST(l.unit_price * 100 AS BIGINT) * 100000000)
                              // CAST((100 - l.discount_pct) * 100 AS BIGINT) AS DECIMAL(20,0))
                        * 0.000001 AS DECIMAL(20,6)) END AS list_exact
  FROM order_lines l
  LEFT JOIN products p ON p.id = l.product_id
  LEFT JOIN categories c ON c.id = p.category_id
)
SELECT id AS line_id, order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY id) AS INTEGER) AS seq,
       product_id, product_name, category_name, quantity, unit_price, discount_pct,
       CAST(unit_price * quantity AS DECIMAL(20,2)) AS line_total,
       CAST(round(list_exact, 2) AS DECIMAL(12,2)) AS list_price
FROM l
