WITH RECURSIVE links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM merchant_users a JOIN merchant_users b USING (email)
    WHERE email NOT IN ('', 'no-reply@shop.example') AND a.id <> b.id
),
reached(id, origin) AS (
    SELECT id, id FROM merchant_users
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
