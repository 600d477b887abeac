SELECT DISTINCT token AS hashed_email FROM matched JOIN tokens USING (email)
