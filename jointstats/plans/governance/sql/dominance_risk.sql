SELECT country, account_tier, count(*) AS accounts, sum(spend) AS revenue,
    max(spend) / nullif(revenue, 0) AS top_share, (top_share > 0.5) IS TRUE AS is_dominated
FROM (
    SELECT country, account_tier, sum(sale_price) AS spend
    FROM matched m JOIN merchant_order_items ON m.id = user_id
    WHERE sale_price IS NOT NULL
    GROUP BY country, account_tier, email
)
GROUP BY country, account_tier HAVING accounts >= 110
