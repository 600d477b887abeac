SELECT account_tier, avg(transaction_amount) AS average_order_value,
    count(DISTINCT m.id) AS number_of_customers
FROM matched m
JOIN merchant_orders o ON m.id = o.user_id
JOIN provider_transactions t ON t.order_id = o.order_id
GROUP BY account_tier HAVING count(DISTINCT email) >= 110
ORDER BY average_order_value DESC
