WITH results(owner_org, resource, size) AS (
    SELECT 'merchant', 'open', count(*) FROM merchant_orders
    UNION ALL
    SELECT 'provider', 'open', count(*) FROM provider_transactions
    UNION ALL
    SELECT unnest(['merchant', 'provider']), 'routine hash_tvf', count(*) FROM users
    UNION ALL
    SELECT 'merchant', 'table merchant_users', count(*)
    FROM (SELECT DISTINCT provider_user_id, age, gender, country, traffic_source FROM matched)
    UNION ALL
    SELECT 'provider', 'table provider_users', count(*)
    FROM (SELECT 1 FROM matched GROUP BY is_verified_user HAVING count(DISTINCT email) >= 110)
    UNION ALL
    SELECT 'provider', 'table provider_transactions', count(DISTINCT order_id)
    FROM merchant_orders JOIN provider_transactions USING (order_id)
),
requests AS (
    SELECT *, CASE
            WHEN share_kind = 'open' THEN 'open'
            WHEN routine_name IS NULL THEN 'table ' || table_name
            WHEN table_name IS NULL THEN 'routine ' || routine_name
        END AS resource
    FROM share_listings
)
SELECT listing_id, CASE
        WHEN size IS NULL THEN 'unpublished'
        WHEN coalesce(list_count(subscribers), 0) = 0 THEN 'no_subscriber'
        WHEN share_kind = 'open' OR allow_egress THEN 'saved'
        ELSE 'view_only'
    END AS outcome,
    if(outcome IN ('saved', 'view_only'), size, NULL) AS result_rows,
    if(outcome = 'saved', size, NULL) AS saved_rows
FROM requests LEFT JOIN results USING (owner_org, resource)
