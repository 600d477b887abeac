WITH by_city AS (
    SELECT *, count(DISTINCT email) OVER (PARTITION BY country, state, city) >= 110 AS city_kept
    FROM users
),
by_state AS (
    SELECT *, city_kept
        OR count(DISTINCT email) OVER (PARTITION BY country, state, city_kept) >= 110 AS state_kept
    FROM by_city
),
by_country AS (
    SELECT *, state_kept
        OR count(DISTINCT email) OVER (PARTITION BY country, state_kept) >= 110 AS country_kept
    FROM by_state
)
SELECT id,
    CASE WHEN city_kept THEN 'city' WHEN state_kept THEN 'state' WHEN country_kept THEN 'country'
        ELSE 'hidden' END AS geo_level,
    if(country_kept, country, NULL) AS country, if(state_kept, state, NULL) AS state,
    if(city_kept, city, NULL) AS city
FROM by_country
