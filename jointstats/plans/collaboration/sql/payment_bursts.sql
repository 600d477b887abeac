SELECT transaction_id, provider_user_id, transaction_timestamp,
    count(*) OVER (
        PARTITION BY provider_user_id ORDER BY transaction_timestamp
        RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW
    ) AS recent_payments,
    is_verified_user
FROM payments LEFT JOIN provider_users USING (provider_user_id)
WHERE transaction_timestamp IS NOT NULL
QUALIFY recent_payments >= 5
