SELECT o.created_at::DATE AS order_day, country, count(*) AS order_count,
    count(paid.order_id) AS wallet_orders,
    wallet_orders / order_count AS wallet_share
FROM valid_orders o
LEFT JOIN users u ON u.id = user_id
LEFT JOIN (SELECT DISTINCT order_id FROM payments) paid ON paid.order_id = o.order_id
WHERE o.created_at IS NOT NULL
GROUP BY order_day, country
