SELECT provider_user_id, city, account_tier FROM provider_users
