WITH children(link_name, child_key, found) AS (
    SELECT 'order_user', user_id, user_id IN (SELECT id FROM merchant_users) FROM merchant_orders
    UNION ALL
    SELECT 'item_order', order_id, order_id IN (SELECT order_id FROM merchant_orders)
    FROM merchant_order_items
    UNION ALL
    SELECT 'order_item', order_id, order_id IN (SELECT order_id FROM merchant_order_items)
    FROM merchant_orders
    UNION ALL
    SELECT 'payment_order', order_id, order_id IN (SELECT order_id FROM merchant_orders)
    FROM provider_transactions
    UNION ALL
    SELECT 'payment_account', provider_user_id,
        provider_user_id IN (SELECT provider_user_id FROM provider_users)
    FROM provider_transactions
),
links(link_name) AS (
    VALUES ('order_user'), ('item_order'), ('order_item'), ('payment_order'), ('payment_account')
)
SELECT l.link_name, count(c.link_name) AS child_rows,
    count(c.link_name) - count(child_key) AS null_rows,
    count(child_key) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT child_key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM links l LEFT JOIN children c ON c.link_name = l.link_name
GROUP BY l.link_name
