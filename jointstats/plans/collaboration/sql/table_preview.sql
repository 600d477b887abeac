SELECT * FROM merchant_orders ORDER BY order_id LIMIT 1000
