SELECT id AS user_id, provider_user_id, age, gender, state, country, traffic_source, account_tier
FROM matched
