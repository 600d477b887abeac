SELECT order_id, user_id, email, city, status, total_price, o.created_at
FROM valid_orders o JOIN item_totals USING (order_id) JOIN users u ON u.id = user_id
