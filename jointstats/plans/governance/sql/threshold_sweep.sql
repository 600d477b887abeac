SELECT min_units, count(*) FILTER (units >= min_units) AS released_groups,
    count(*) FILTER (units < min_units) AS suppressed_groups,
    coalesce(sum(customers) FILTER (units >= min_units), 0)::BIGINT AS released_customers,
    coalesce(sum(customers) FILTER (units < min_units), 0)::BIGINT AS suppressed_customers
FROM (VALUES (2), (10), (25), (50), (110), (500)) thresholds(min_units)
LEFT JOIN (
    SELECT count(*) AS customers, count(DISTINCT email) AS units
    FROM matched GROUP BY country, state, city, account_tier
) ON true
GROUP BY min_units
