SELECT provider_user_id, is_verified_user, count(*) AS comparable_payments,
    count(*) FILTER (u.email <> a.email) AS foreign_payments,
    count(DISTINCT u.id) FILTER (u.email <> a.email) AS foreign_buyers,
    coalesce(sum(transaction_amount) FILTER (u.email <> a.email), 0) AS foreign_amount
FROM payments
JOIN provider_users a USING (provider_user_id)
JOIN merchant_orders USING (order_id)
JOIN users u ON u.id = user_id AND u.email IS NOT NULL
GROUP BY provider_user_id, is_verified_user HAVING foreign_payments > 0
