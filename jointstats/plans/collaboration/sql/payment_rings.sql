WITH RECURSIVE dealings AS (
    SELECT DISTINCT provider_user_id AS account, user_id
    FROM payments JOIN merchant_orders USING (order_id) WHERE user_id IS NOT NULL
),
spokes AS (SELECT account, min(account) OVER (PARTITION BY user_id) AS other FROM dealings),
links AS (SELECT account, other FROM spokes UNION SELECT other, account FROM spokes),
reached(account, origin) AS (
    SELECT account, account FROM dealings
    UNION
    SELECT other, origin FROM reached JOIN links USING (account) WHERE origin < other
),
members AS (SELECT account, min(origin) AS ring_id FROM reached GROUP BY account),
rings AS (
    SELECT ring_id, count(DISTINCT account) AS ring_accounts, count(DISTINCT user_id) AS ring_buyers
    FROM members JOIN dealings USING (account) GROUP BY ring_id
)
SELECT account AS provider_user_id, ring_id, ring_accounts, ring_buyers
FROM members JOIN rings USING (ring_id) WHERE ring_accounts > 1
