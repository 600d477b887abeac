SELECT is_verified_user, count(DISTINCT m.id) AS number_of_customers, count(*) AS order_count,
    count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
    count(*) FILTER (status = 'Returned') AS returned_orders,
    (cancelled_orders + returned_orders) / order_count AS undone_rate
FROM matched m JOIN merchant_orders ON m.id = user_id
GROUP BY is_verified_user HAVING count(DISTINCT email) >= 110
