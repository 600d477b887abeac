SELECT id, token AS hashed_email, age, gender, state, country, traffic_source, created_at
FROM users LEFT JOIN tokens USING (email)
