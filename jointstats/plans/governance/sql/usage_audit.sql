SELECT subscriber_email, listing_id, queried_at::DATE AS query_day, count(*) AS query_count,
    count(*) FILTER (query_kind IN ('export', 'train')) AS egress_queries,
    coalesce(sum(bytes_processed), 0)::BIGINT AS total_bytes, min(queried_at) AS first_at,
    max(queried_at) AS last_at, count(DISTINCT client_info.ip) AS distinct_ips
FROM queries GROUP BY subscriber_email, listing_id, query_day
