-- Each seller's own order lines.
SELECT p.seller_id, l.order_id, l.id AS line_id, l.product_id, l.product_name, l.quantity, l.unit_price,
       CAST(l.unit_price * l.quantity AS DECIMAL(20,2)) AS line_total
FROM order_lines l JOIN products p ON p.id = l.product_id
