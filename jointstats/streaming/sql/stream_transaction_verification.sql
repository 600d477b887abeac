SELECT transaction_id, order_id, created_at, transaction_timestamp
FROM payments JOIN merchant_orders USING (order_id)
WHERE transaction_timestamp
    BETWEEN created_at - INTERVAL 5 MINUTES AND created_at + INTERVAL 24 HOURS
