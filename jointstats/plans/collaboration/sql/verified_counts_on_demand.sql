SELECT is_verified_user, count(DISTINCT u.id) AS number_of_customers
FROM users u
JOIN (SELECT email, token FROM users JOIN tokens USING (email)) routine USING (email)
JOIN (SELECT token, is_verified_user FROM provider_users JOIN tokens USING (email)) USING (token)
GROUP BY is_verified_user HAVING count(DISTINCT token) >= 110
