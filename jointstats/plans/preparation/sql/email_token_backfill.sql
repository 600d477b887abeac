SELECT 'merchant_users' AS table_name, id AS row_id, email, token AS hashed_email
FROM merchant_users LEFT JOIN tokens USING (email)
UNION ALL
SELECT 'provider_users', provider_user_id, email, coalesce(hashed_email, token)
FROM provider_users LEFT JOIN tokens USING (email)
