SELECT o.created_at::DATE AS snapshot_day, count(*) AS order_rows,
    coalesce(sum(t.item_rows), 0)::BIGINT AS item_rows, count(DISTINCT u.id) AS user_rows,
    count(*) FILTER (late) AS added_orders,
    coalesce(sum(t.item_rows) FILTER (late), 0)::BIGINT AS added_items,
    count(DISTINCT u.id) - count(DISTINCT u.id) FILTER (NOT late) AS added_users
FROM (SELECT *, loaded_at >= TIMESTAMP '2025-09-25' AS late FROM merchant_orders) o
LEFT JOIN item_totals t USING (order_id)
LEFT JOIN users u ON u.id = user_id
WHERE o.created_at IS NOT NULL
GROUP BY snapshot_day
