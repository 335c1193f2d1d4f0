-- Display code, label and delivery-path step of every order.
SELECT id AS order_id, printf('ORD-%03d', id) AS order_code, status,
       array_to_string(list_transform(string_split(replace(status, '_', ' '), ' '),
                       lambda w: upper(w[1]) || lower(w[2:])), ' ') AS status_label,
       CAST(CASE status WHEN 'pending' THEN 0 WHEN 'processing' THEN 1
                        WHEN 'out_for_delivery' THEN 2 WHEN 'delivered' THEN 3 END AS INTEGER) AS step,
       CASE status WHEN 'pending' THEN 'processing' WHEN 'processing' THEN 'out_for_delivery'
                   WHEN 'out_for_delivery' THEN 'delivered' END AS next_status,
       status = 'pending' AS can_cancel, status IN ('delivered', 'cancelled') AS is_final
FROM shop_orders
