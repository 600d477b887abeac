WITH changes AS (
    SELECT provider_user_id, email, date_of_birth, city, account_tier, is_verified_user
    FROM account_lines WHERE reason IS NULL
    QUALIFY
        row_number() OVER (PARTITION BY provider_user_id ORDER BY landed_at DESC, line_id DESC) = 1
),
merged AS (
    SELECT * FROM changes
    UNION ALL
    SELECT * EXCLUDE (hashed_email) FROM provider_users ANTI JOIN changes USING (provider_user_id)
)
SELECT m.*,
    coalesce(p.hashed_email, to_base64(unhex(sha256(m.email || 'fixture-salt')))) AS hashed_email
FROM merged m LEFT JOIN provider_users p USING (provider_user_id, email)
