SELECT column_set, class_size, count(*) AS class_count, sum(members)::BIGINT AS user_count
FROM (
    SELECT CASE grouping(gender, state) WHEN 0 THEN 'model' WHEN 1 THEN 'enrichment' ELSE 'view' END
            AS column_set,
        count(DISTINCT email) AS class_size, count(*) AS members
    FROM users WHERE email IS NOT NULL
    GROUP BY GROUPING SETS (
        (age, country),
        (age, country, gender, traffic_source),
        (age, country, gender, traffic_source, state)
    )
)
GROUP BY column_set, class_size
