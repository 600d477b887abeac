SELECT is_verified_user, count(DISTINCT id) AS number_of_customers
FROM matched GROUP BY is_verified_user HAVING count(DISTINCT email) >= 110
