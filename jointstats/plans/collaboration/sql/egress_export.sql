SELECT unnest(['parquet', 'json', 'csv']) AS export_format, *
FROM (SELECT DISTINCT provider_user_id, age, gender, city, country FROM matched)
