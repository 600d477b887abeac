WITH placed AS (
    SELECT cohort, order_id, status, item_rows, u.id, email
    FROM cohort_orders LEFT JOIN item_totals USING (order_id) LEFT JOIN users u ON u.id = user_id
),
sampled AS (
    SELECT order_id, true AS paid FROM placed
    WHERE item_rows > 0 AND email IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')
    QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY sha256('42|sample|' || order_id))
        <= count(*) OVER (PARTITION BY cohort) // 2
),
counts AS (
    SELECT cohort, count(order_id) AS orders, coalesce(sum(item_rows), 0)::BIGINT AS items,
        count(DISTINCT id) AS buyers, count(DISTINCT id) FILTER (email IS NOT NULL) AS hashed,
        count(DISTINCT email) AS emails, count(paid) AS paid_orders,
        count(DISTINCT email) FILTER (paid) AS accounts
    FROM cohorts LEFT JOIN placed USING (cohort) LEFT JOIN sampled USING (order_id)
    GROUP BY cohort
)
SELECT cohort,
    unnest(['orders', 'order_items', 'users', 'provider_users', 'transactions']) AS table_name,
    unnest([orders, items, buyers, accounts, paid_orders]) AS total_rows,
    unnest([NULL, NULL, hashed, accounts, NULL]) AS hashed_rows,
    unnest([NULL, NULL, emails, accounts, NULL]) AS unique_hashes
FROM counts
