WITH emails(party, email) AS (
    SELECT 'merchant', email FROM users
    UNION ALL SELECT 'provider', email FROM provider_users
    UNION ALL SELECT NULL, NULL
),
cleaned AS (
    SELECT party, unnest(['none', 'trimmed', 'folded']) AS cleaning,
        unnest([email, trim(email, ' '), translate(trim(email, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')]) AS form
    FROM emails
)
SELECT cleaning, count(DISTINCT form) FILTER (party = 'merchant') AS merchant_tokens,
    count(DISTINCT form) FILTER (party = 'provider') AS provider_tokens,
    merchant_tokens + provider_tokens - count(DISTINCT form) AS shared_tokens,
    shared_tokens / nullif(merchant_tokens, 0) AS match_rate
FROM cleaned GROUP BY cleaning
