WITH gaps AS (
    SELECT *, queried_at > lag(queried_at) OVER (PARTITION BY subscriber_email ORDER BY queried_at)
        + INTERVAL 30 MINUTES AS starts_session
    FROM queries WHERE subscriber_email IS NOT NULL AND queried_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_session)
        OVER (PARTITION BY subscriber_email ORDER BY queried_at) AS session_number
    FROM gaps
)
SELECT subscriber_email, min(queried_at) AS first_at, max(queried_at) AS last_at,
    count(*) AS query_count, count(DISTINCT listing_id) AS listing_count,
    count(*) FILTER (query_kind IN ('export', 'train')) AS egress_queries
FROM numbered GROUP BY subscriber_email, session_number
