SELECT account_tier, payment_day, count(DISTINCT provider_user_id) AS paying_accounts,
    count(*) AS payment_count, coalesce(sum(transaction_amount), 0) AS total_amount
FROM (SELECT *, transaction_timestamp::DATE AS payment_day FROM payments)
JOIN provider_users USING (provider_user_id)
WHERE payment_day IS NOT NULL
GROUP BY GROUPING SETS ((account_tier, payment_day), (account_tier))
HAVING paying_accounts >= 110
