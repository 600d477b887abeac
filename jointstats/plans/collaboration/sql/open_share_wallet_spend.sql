SELECT provider_user_id, account_tier, count(order_id) AS order_count,
    coalesce(sum(total_price), 0) AS merchant_spend,
    coalesce(sum(total_price) FILTER (order_id IN (SELECT order_id FROM payments)), 0)
        AS wallet_spend
FROM matched m LEFT JOIN valid_orders ON m.id = user_id LEFT JOIN item_totals USING (order_id)
GROUP BY provider_user_id, account_tier
