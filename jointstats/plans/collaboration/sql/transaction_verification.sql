SELECT order_id FROM merchant_orders INTERSECT SELECT order_id FROM provider_transactions
