SELECT transaction_id, order_id, provider_user_id, transaction_amount, transaction_timestamp,
    status, line_id
FROM payment_lines WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, line_id DESC) = 1
