SELECT CASE grouping(country, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
    END AS geo_level,
    country, state, city, count(*) AS number_of_customers,
    count(*) FILTER (account_tier IN ('Premium', 'Business')) / count(*) AS paid_tier_share
FROM matched GROUP BY ROLLUP (country, state, city) HAVING count(DISTINCT email) >= 110
