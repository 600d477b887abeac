SELECT * FROM users
JOIN (SELECT id, count(*) AS source_rows FROM merchant_users GROUP BY id) USING (id)
