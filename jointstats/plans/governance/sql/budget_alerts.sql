SELECT subscriber_email, query_day, alert_percent, log_id, queried_at, bytes_so_far
FROM (
    SELECT *, queried_at::DATE AS query_day, (sum(greatest(bytes_processed, 0)) OVER (
        PARTITION BY subscriber_email, queried_at::DATE ORDER BY queried_at, log_id
    ))::BIGINT AS bytes_so_far
    FROM queries WHERE subscriber_email IS NOT NULL AND queried_at IS NOT NULL
)
JOIN (VALUES (50), (75), (90), (100)) alerts(alert_percent)
    ON bytes_so_far >= alert_percent::BIGINT * 1000000000
QUALIFY row_number() OVER (
    PARTITION BY subscriber_email, query_day, alert_percent ORDER BY queried_at, log_id
) = 1
