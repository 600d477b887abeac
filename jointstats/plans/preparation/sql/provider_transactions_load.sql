SELECT transaction_id, order_id, provider_user_id, transaction_amount, transaction_timestamp, status
FROM payment_lines QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
