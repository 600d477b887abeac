SELECT CASE
        WHEN hashed_email IS NULL THEN 'missing'
        WHEN hashed_email = token THEN 'current'
        WHEN hashed_email = to_base64(unhex(sha256(email || 'retired-salt-1'))) THEN 'retired_1'
        WHEN hashed_email = to_base64(unhex(sha256(email || 'retired-salt-2'))) THEN 'retired_2'
        ELSE 'unknown'
    END AS token_state,
    count(*) AS accounts,
    count(*) FILTER (email IN (SELECT email FROM merchant_users)) AS known_to_merchant
FROM provider_users LEFT JOIN tokens USING (email)
GROUP BY token_state
