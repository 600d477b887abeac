SELECT log_id, listing_id, subscriber_email, CASE
        WHEN share_kind IS NULL THEN 'unknown_listing'
        WHEN list_contains(subscribers, subscriber_email) IS NOT TRUE THEN 'not_subscribed'
        WHEN share_kind = 'open' OR table_name IS NULL THEN 'allowed'
        WHEN coalesce(len(join_columns), 0) = 0 THEN 'no_join'
        WHEN len(list_filter(join_columns, lambda name: name IS DISTINCT FROM
            if(table_name = 'provider_transactions', 'order_id', 'hashed_email'))) > 0
            THEN 'wrong_join'
        WHEN table_name = 'provider_users'
            AND (query_kind IN ('aggregate', 'noisy_aggregate')) IS NOT TRUE THEN 'raw_rows'
        WHEN table_name = 'provider_users' AND requested_threshold < 110 THEN 'low_threshold'
        WHEN query_kind IN ('export', 'train') AND allow_egress IS NOT TRUE THEN 'egress'
        ELSE 'allowed'
    END AS decision
FROM queries LEFT JOIN share_listings USING (listing_id)
