-- Best sellers by frozen name (ignoring case, accents and trailing spaces), top ${k}.
WITH g AS (
  SELECT rtrim(strip_accents(lower(product_name))) AS k, min(product_name) AS product_name,
         CAST(count(*) AS BIGINT) AS qty, CAST(sum(unit_price) AS DECIMAL(20,2)) AS revenue
  FROM order_lines GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY qty DESC, product_name) AS rn FROM g
)
SELECT product_name, qty, revenue, CAST(rn AS INTEGER) AS position FROM r WHERE rn <= ${k}
