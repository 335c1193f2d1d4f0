-- Each order's tracking rows, oldest first.
SELECT id AS tracking_id, order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY changed_at ASC NULLS FIRST, id) AS INTEGER) AS seq,
       status, note, changed_by, changed_at
FROM order_tracking
