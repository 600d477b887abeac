WITH released AS (
    SELECT request_id, account_tier, is_verified_user, count(DISTINCT id) AS number_of_customers,
        coalesce(sum(transaction_amount), 0) AS total_amount
    FROM request_users JOIN merchant_orders ON user_id = id
    JOIN provider_transactions USING (order_id)
    WHERE coalesce(requested_threshold, 110) >= 110
    GROUP BY request_id, account_tier, is_verified_user, requested_threshold
    HAVING count(DISTINCT email) >= coalesce(requested_threshold, 110)
)
SELECT q.request_id,
    CASE WHEN requested_threshold < 110 THEN 'refused' WHEN r.request_id IS NULL THEN 'suppressed'
        ELSE 'released' END AS outcome,
    account_tier, is_verified_user, number_of_customers, total_amount
FROM template_requests q LEFT JOIN released r ON r.request_id = q.request_id
