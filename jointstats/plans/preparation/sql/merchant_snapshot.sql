SELECT cohort, order_id, user_id, status, o.created_at, coalesce(item_rows, 0) AS item_rows,
    total_price AS item_total, u.id IS NOT NULL AS has_user, email, city
FROM cohort_orders o
LEFT JOIN item_totals USING (order_id)
LEFT JOIN users u ON u.id = user_id
