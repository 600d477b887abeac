SELECT 'merchant_users' AS table_name, count(*) AS total_rows, count(*) AS rows_updated,
    count(email) AS hashed_rows, count(DISTINCT email) AS unique_hashes
FROM users
UNION ALL
SELECT 'provider_users', count(*), count(*) - count(hashed_email),
    count(coalesce(hashed_email, token)), count(DISTINCT coalesce(hashed_email, token))
FROM provider_users LEFT JOIN tokens USING (email)
