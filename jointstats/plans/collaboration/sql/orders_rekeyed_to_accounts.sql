SELECT order_id, provider_user_id, status, o.created_at
FROM merchant_orders o JOIN matched m ON m.id = user_id
