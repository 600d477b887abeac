SELECT staff_email, order_id, status,
    if(bool_or(staff_role = 'analyst'), email, 'XXXXX' || regexp_extract(email, '@[^@]*$')) AS email
FROM users u
JOIN staff_entitlements e ON e.country = u.country OR e.country = '*'
JOIN merchant_orders ON u.id = user_id
WHERE staff_email IS NOT NULL
GROUP BY staff_email, order_id, status, u.email
