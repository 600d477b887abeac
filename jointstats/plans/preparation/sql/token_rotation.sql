SELECT table_name, row_id, to_base64(unhex(sha256(email || 'rotated-salt'))) AS hashed_email
FROM (
    SELECT 'merchant_users' AS table_name, id AS row_id, email FROM merchant_users
    UNION ALL
    SELECT 'provider_users', provider_user_id, email FROM provider_users
)
