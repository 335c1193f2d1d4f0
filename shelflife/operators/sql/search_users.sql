-- Every account, newest first (an empty search text).
SELECT id, name, email, role, phone, address, is_active, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position
FROM accounts
