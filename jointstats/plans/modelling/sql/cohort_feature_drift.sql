WITH members AS (
    SELECT cohort, unnest(['age', 'gender', 'state', 'country', 'traffic_source']) AS feature_name,
        unnest([floor(age / 10)::BIGINT::VARCHAR, gender, state, country, traffic_source]) AS bucket
    FROM users JOIN (SELECT DISTINCT cohort, user_id FROM cohort_orders) ON id = user_id
),
counts AS (
    SELECT feature_name, count(*) FILTER (cohort = 'training') AS training,
        count(*) FILTER (cohort = 'inference') AS inference
    FROM members GROUP BY feature_name, bucket
),
shares AS (
    SELECT *, (training + 0.5) / sum(training + 0.5) OVER (PARTITION BY feature_name) AS p,
        (inference + 0.5) / sum(inference + 0.5) OVER (PARTITION BY feature_name) AS q
    FROM counts
)
SELECT feature_name, count(*) AS bucket_count, sum(training)::BIGINT AS training_users,
    sum(inference)::BIGINT AS inference_users, sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY feature_name
