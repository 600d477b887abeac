WITH tiers AS (
    SELECT country, traffic_source, floor(age / 10)::BIGINT * 10 AS age_decade, account_tier,
        count(DISTINCT email) AS in_tier
    FROM matched GROUP BY ALL
),
shares AS (
    SELECT *, in_tier / sum(in_tier) OVER (PARTITION BY country, traffic_source, age_decade) AS part
    FROM tiers
)
SELECT country, traffic_source, age_decade, sum(in_tier)::BIGINT AS accounts,
    first(account_tier ORDER BY in_tier DESC, account_tier DESC NULLS LAST) AS top_tier,
    max(part) AS top_share, exp(-sum(part * ln(part))) AS diversity
FROM shares GROUP BY country, traffic_source, age_decade HAVING accounts >= 110
