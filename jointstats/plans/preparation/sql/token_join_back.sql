SELECT u.*, token AS hashed_email
FROM users u JOIN (SELECT email, token FROM users JOIN tokens USING (email)) USING (email)
