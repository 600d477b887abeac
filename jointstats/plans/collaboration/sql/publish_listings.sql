WITH shareable(owner_org, table_name, join_column, min_units, privacy_unit, shared_rows) AS (
    SELECT 'merchant', 'merchant_users', 'hashed_email', NULL::BIGINT, NULL, count(*) FROM users
    UNION ALL
    SELECT 'provider', 'provider_users', 'hashed_email', 110, 'hashed_email', count(*)
    FROM provider_users
    UNION ALL
    SELECT 'provider', 'provider_transactions', 'order_id', NULL, NULL, count(*)
    FROM provider_transactions
)
SELECT listing_id, CASE
        WHEN l.owner_org NOT IN ('merchant', 'provider') THEN 'bad_owner'
        WHEN share_kind = 'open' THEN 'published'
        WHEN (l.table_name IS NULL) = (routine_name IS NULL) THEN 'bad_resource'
        WHEN routine_name = 'hash_tvf' OR s.table_name IS NOT NULL THEN 'published'
        ELSE 'unsupported'
    END AS outcome,
    join_column, min_units, privacy_unit, shared_rows,
    outcome = 'published' AND (share_kind = 'open' OR allow_egress IS TRUE) AS egress_allowed
FROM share_listings l
LEFT JOIN shareable s ON s.owner_org = l.owner_org AND s.table_name = l.table_name
    AND share_kind <> 'open' AND routine_name IS NULL
