SELECT p.*, total_price AS order_total, CASE
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN (isfinite(paid_amount) AND isfinite(total_price)) IS NOT TRUE THEN 'no_amount'
        WHEN abs(paid_amount - total_price) < 0.005 THEN 'matched'
        WHEN paid_amount > total_price THEN 'overpaid'
        ELSE 'underpaid'
    END AS verdict,
    (status IN ('Cancelled', 'Returned')) IS TRUE AS order_undone
FROM (
    SELECT order_id, count(*) AS payment_count, sum(transaction_amount) AS paid_amount
    FROM payments GROUP BY order_id
) p
LEFT JOIN merchant_orders o ON o.order_id = p.order_id
LEFT JOIN item_totals t ON t.order_id = o.order_id
