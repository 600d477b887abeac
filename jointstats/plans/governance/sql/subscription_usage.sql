WITH subscriptions AS (
    SELECT DISTINCT listing_id, unnest(subscribers) AS subscriber_email, true AS subscribed
    FROM share_listings
)
SELECT listing_id, subscriber_email,
    CASE WHEN subscribed IS NULL THEN 'not_subscribed' WHEN count(log_id) = 0 THEN 'unused'
        ELSE 'active' END AS standing,
    count(log_id) AS query_count, max(queried_at) AS last_at
FROM subscriptions FULL JOIN queries USING (listing_id, subscriber_email)
WHERE listing_id IS NOT NULL AND subscriber_email IS NOT NULL
GROUP BY listing_id, subscriber_email, subscribed
