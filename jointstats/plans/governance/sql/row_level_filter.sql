SELECT DISTINCT staff_email, id, u.country, city
FROM users u JOIN staff_entitlements e ON e.country = u.country OR e.country = '*'
WHERE staff_email IS NOT NULL
