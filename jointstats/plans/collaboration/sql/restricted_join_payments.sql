SELECT transaction_id, order_id, user_id, o.status AS order_status, p.status AS payment_status,
    transaction_amount
FROM payments p JOIN merchant_orders o USING (order_id)
