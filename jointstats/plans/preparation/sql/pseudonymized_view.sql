SELECT token AS hashed_email, age, country FROM users LEFT JOIN tokens USING (email)
