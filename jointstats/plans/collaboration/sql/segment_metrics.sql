SELECT country, traffic_source, count(*) AS item_rows, avg(sale_price) AS average_sale_price,
    count(DISTINCT u.id) AS number_of_customers
FROM users u JOIN merchant_order_items ON u.id = user_id
GROUP BY country, traffic_source
ORDER BY average_sale_price DESC
