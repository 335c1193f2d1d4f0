-- Receipt header of every order with its payment.
SELECT o.id AS order_id, o.customer_id, o.created_at, o.status, o.total_amount, o.delivery_name,
       o.delivery_phone, o.delivery_address, o.delivery_city, o.notes, p.transaction_ref,
       p.method AS pay_method, p.status AS pay_status,
       CASE WHEN p.status = 'success' THEN 'collected' WHEN p.status = 'failed' THEN 'not collected'
            ELSE 'awaiting' END AS payment_label
FROM shop_orders o LEFT JOIN payments p ON p.order_id = o.id
