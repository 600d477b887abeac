SELECT traffic_source, account_tier, count(*) AS number_of_customers,
    count(*) FILTER (is_verified_user) AS verified_customers, avg(age) AS average_age
FROM matched GROUP BY traffic_source, account_tier HAVING count(DISTINCT email) >= 120
