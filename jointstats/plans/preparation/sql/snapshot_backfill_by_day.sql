SELECT o.created_at::DATE AS snapshot_day, count(*) AS order_rows,
    coalesce(sum(item_rows), 0)::BIGINT AS item_rows, count(DISTINCT u.id) AS user_rows,
    count(DISTINCT email) AS distinct_emails
FROM merchant_orders o
LEFT JOIN item_totals USING (order_id)
LEFT JOIN users u ON u.id = user_id
WHERE o.created_at IS NOT NULL
GROUP BY snapshot_day
