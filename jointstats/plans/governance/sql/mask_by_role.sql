SELECT unnest(['analyst', 'developer']) AS staff_role, u.id,
    unnest([email, 'XXXXX' || regexp_extract(email, '@[^@]*$')]) AS email,
    coalesce(revenue, 0) AS revenue
FROM users u
LEFT JOIN (SELECT user_id, sum(sale_price) AS revenue FROM merchant_order_items GROUP BY user_id)
    ON u.id = user_id
