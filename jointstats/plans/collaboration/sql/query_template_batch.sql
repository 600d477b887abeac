WITH released AS (
    SELECT request_id, count(*) AS number_of_customers,
        if(template_name = 'by_tier', account_tier, is_verified_user::VARCHAR) AS group_value
    FROM request_users
    GROUP BY request_id, group_value, requested_threshold
    HAVING count(DISTINCT email) >= coalesce(requested_threshold, 110)
),
requests AS (
    SELECT request_id, template_name IN ('by_tier', 'by_verification')
        AND coalesce(requested_threshold, 110) >= 110 AS allowed
    FROM template_requests
)
SELECT q.request_id,
    CASE WHEN r.request_id IS NOT NULL THEN 'released' WHEN allowed THEN 'suppressed'
        ELSE 'refused' END AS outcome,
    group_value, number_of_customers
FROM requests q LEFT JOIN released r ON r.request_id = q.request_id AND allowed
