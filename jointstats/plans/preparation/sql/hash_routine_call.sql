SELECT email, token AS hashed_email FROM merchant_users LEFT JOIN tokens USING (email)
