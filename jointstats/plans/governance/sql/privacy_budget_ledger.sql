WITH RECURSIVE requests AS (
    SELECT log_id, subscriber_email, listing_id, try_cast(epsilon AS DECIMAL(24, 12)) AS epsilon,
        row_number() OVER (
            PARTITION BY subscriber_email, listing_id ORDER BY queried_at, log_id
        ) AS turn
    FROM queries
    WHERE query_kind = 'noisy_aggregate' AND subscriber_email IS NOT NULL
        AND listing_id IS NOT NULL AND queried_at IS NOT NULL
),
ledger(log_id, subscriber_email, listing_id, turn, granted, epsilon_spent) AS (
    SELECT log_id, subscriber_email, listing_id, 0::BIGINT, false, 0::DECIMAL(24, 12)
    FROM requests WHERE turn = 1
    UNION ALL
    SELECT r.log_id, r.subscriber_email, r.listing_id, r.turn,
        (epsilon > 0 AND l.epsilon_spent + epsilon <= 3) IS TRUE AS fits,
        l.epsilon_spent + if(fits, epsilon, 0)
    FROM ledger l JOIN requests r ON r.subscriber_email = l.subscriber_email
        AND r.listing_id = l.listing_id AND r.turn = l.turn + 1
)
SELECT * EXCLUDE (turn) REPLACE (epsilon_spent::DOUBLE AS epsilon_spent) FROM ledger WHERE turn > 0
