WITH bought AS (
    SELECT account_tier, product_id, user_id, email, sale_price
    FROM matched m JOIN merchant_order_items ON m.id = user_id
    WHERE product_id IS NOT NULL
),
leaders AS (
    SELECT account_tier, product_id, row_number() OVER (
        PARTITION BY account_tier ORDER BY count(DISTINCT user_id) DESC, product_id
    ) AS place
    FROM bought GROUP BY account_tier, product_id HAVING count(DISTINCT email) >= 110
    QUALIFY place <= 10
)
SELECT b.account_tier, coalesce(place, 0)::INT AS product_rank, l.product_id,
    count(DISTINCT user_id) AS number_of_customers, coalesce(sum(sale_price), 0) AS revenue
FROM bought b
LEFT JOIN leaders l
    ON l.account_tier IS NOT DISTINCT FROM b.account_tier AND l.product_id = b.product_id
GROUP BY b.account_tier, place, l.product_id HAVING count(DISTINCT email) >= 110
