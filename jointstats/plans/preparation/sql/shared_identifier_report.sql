SELECT token AS hashed_email, count(*) AS id_count, min(id) AS first_id, max(id) AS last_id
FROM users JOIN tokens USING (email)
GROUP BY token HAVING count(*) > 1
