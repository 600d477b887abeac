SELECT cohort, account_tier, avg(transaction_amount) AS average_order_value,
    count(DISTINCT m.id) AS number_of_customers
FROM matched m
JOIN (
    SELECT * FROM cohort_orders
    UNION ALL SELECT 'history', * FROM merchant_orders WHERE created_at IS NOT NULL
) o ON m.id = o.user_id
JOIN provider_transactions t ON t.order_id = o.order_id
GROUP BY cohort, account_tier HAVING count(DISTINCT email) >= 110
