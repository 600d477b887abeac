WITH changes AS (
    SELECT transaction_id, order_id, provider_user_id, transaction_amount, transaction_timestamp,
        status
    FROM payment_lines WHERE reason IS NULL
    QUALIFY
        row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT *, 'updated' AS change_kind FROM changes SEMI JOIN payments USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN payments USING (transaction_id)
UNION ALL SELECT *, 'kept' FROM payments ANTI JOIN changes USING (transaction_id)
