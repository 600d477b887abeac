SELECT provider_user_id, email, date_of_birth, city, account_tier, is_verified_user
FROM account_lines QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
