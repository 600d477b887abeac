SELECT DISTINCT provider_user_id, age, gender, country AS merchant_customer_country, traffic_source
FROM matched
