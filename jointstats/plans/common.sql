-- Definitions that the jobs' SQL statements share. DuckDB evaluates only those that are used.
WITH users AS (
    SELECT * FROM merchant_users
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY created_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
            email DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
            street_address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
            country DESC NULLS LAST, traffic_source DESC NULLS LAST
    ) = 1
),
matched AS (
    SELECT u.*, p.provider_user_id, p.account_tier, p.is_verified_user
    FROM users u JOIN provider_users p USING (email)
),
tokens AS (
    SELECT email, to_base64(unhex(sha256(email || 'fixture-salt'))) AS token
    FROM (SELECT email FROM merchant_users UNION SELECT email FROM provider_users)
),
payments AS (SELECT DISTINCT * FROM provider_transactions),
queries AS (SELECT DISTINCT * FROM share_query_log),
valid_orders AS (SELECT * FROM merchant_orders WHERE status NOT IN ('Cancelled', 'Returned')),
item_totals AS (
    SELECT order_id, count(*) AS item_rows, sum(sale_price) AS total_price
    FROM merchant_order_items GROUP BY order_id
),
cohorts(cohort, cohort_day) AS (
    VALUES ('training', DATE '2025-09-23'), ('inference', DATE '2025-09-24')
),
cohort_orders AS (
    SELECT cohort, o.* FROM merchant_orders o JOIN cohorts ON o.created_at::DATE = cohort_day
),
request_users AS (
    SELECT r.request_id, r.template_name, r.requested_threshold, m.*
    FROM template_requests r JOIN matched m
        ON (r.country IS NULL OR m.country = r.country)
        AND (r.traffic_source IS NULL OR m.traffic_source = r.traffic_source)
        AND (r.min_age IS NULL OR m.age >= r.min_age)
        AND (r.max_age IS NULL OR m.age <= r.max_age)
),

-- Landed lines, typed without coercion.
landed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc
    FROM provider_load_lines WHERE regexp_matches(line_text, '[^\s\pZ]')
),
account_fields AS (
    SELECT line_id, file_name, target_table, landed_at, doc,
        CASE WHEN json_type(doc, '$.provider_user_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'provider_user_id' AS BIGINT) END AS provider_user_id,
        CASE WHEN json_type(doc, '$.email') = 'VARCHAR' THEN doc ->> 'email' END AS email,
        CASE WHEN regexp_full_match(doc ->> 'date_of_birth', '\d{4}-\d\d-\d\d')
            THEN try_cast(doc ->> 'date_of_birth' AS DATE) END AS date_of_birth,
        CASE WHEN json_type(doc, '$.city') = 'VARCHAR' THEN doc ->> 'city' END AS city,
        CASE WHEN json_type(doc, '$.account_tier') = 'VARCHAR'
            THEN doc ->> 'account_tier' END AS account_tier,
        CASE WHEN json_type(doc, '$.is_verified_user') = 'BOOLEAN'
            THEN (doc ->> 'is_verified_user') = 'true' END AS is_verified_user
    FROM landed WHERE target_table = 'provider_users'
),
account_lines AS (
    SELECT * EXCLUDE (doc), CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (doc ->> 'provider_user_id') IS NULL OR (doc ->> 'email') IS NULL
            THEN 'missing_required'
        WHEN provider_user_id IS NULL OR email IS NULL
            OR (date_of_birth IS NULL AND (doc ->> 'date_of_birth') IS NOT NULL)
            OR (city IS NULL AND (doc ->> 'city') IS NOT NULL)
            OR (account_tier IS NULL AND (doc ->> 'account_tier') IS NOT NULL)
            OR (is_verified_user IS NULL AND (doc ->> 'is_verified_user') IS NOT NULL)
            THEN 'wrong_type'
    END AS reason
    FROM account_fields
),
payment_fields AS (
    SELECT line_id, file_name, target_table, landed_at, doc,
        CASE WHEN json_type(doc, '$.transaction_id') = 'VARCHAR'
            THEN doc ->> 'transaction_id' END AS transaction_id,
        CASE WHEN json_type(doc, '$.order_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'order_id' AS BIGINT) END AS order_id,
        CASE WHEN json_type(doc, '$.provider_user_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'provider_user_id' AS BIGINT) END AS provider_user_id,
        CASE WHEN json_type(doc, '$.transaction_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'transaction_amount' AS DOUBLE) END AS transaction_amount,
        CASE WHEN regexp_full_match(
                doc ->> 'transaction_timestamp',
                '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast(doc ->> 'transaction_timestamp' AS TIMESTAMPTZ)))
        END AS transaction_timestamp,
        CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> 'status' END AS status
    FROM landed WHERE target_table = 'provider_transactions'
),
payment_lines AS (
    SELECT * EXCLUDE (doc), CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (doc ->> 'transaction_id') IS NULL OR (doc ->> 'order_id') IS NULL
            OR (doc ->> 'provider_user_id') IS NULL THEN 'missing_required'
        WHEN transaction_id IS NULL OR order_id IS NULL OR provider_user_id IS NULL
            OR (transaction_amount IS NULL AND (doc ->> 'transaction_amount') IS NOT NULL)
            OR (transaction_timestamp IS NULL AND (doc ->> 'transaction_timestamp') IS NOT NULL)
            OR (status IS NULL AND (doc ->> 'status') IS NOT NULL)
            THEN 'wrong_type'
    END AS reason
    FROM payment_fields
),

-- Every text cell with each detector's matches, and whether each match passes its check.
text_cells AS (
    SELECT 'merchant_users' AS table_name, column_name, cell FROM merchant_users
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        first_name, last_name, email, gender, street_address, city, state, country, traffic_source))
    UNION ALL BY NAME
    SELECT 'provider_users' AS table_name, column_name, cell FROM provider_users
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (email, city, account_tier, hashed_email))
    UNION ALL BY NAME
    SELECT 'provider_transactions' AS table_name, column_name, cell FROM provider_transactions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (transaction_id, status))
    UNION ALL BY NAME
    SELECT 'support_notes' AS table_name, column_name, cell, note_id FROM support_notes
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (channel, body))
    UNION ALL BY NAME
    SELECT 'documents' AS table_name, 'text' AS column_name, text AS cell, source FROM documents
),
matched_cells AS (
    SELECT *, 'email' AS detector, '[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]+\.[A-Za-z]{2,}' AS pattern,
        regexp_extract_all(cell, pattern) AS hits FROM text_cells
    UNION ALL
    SELECT *, 'card', '[0-9]{4}([ -]?[0-9]{4}){3}' AS pattern,
        regexp_extract_all(cell, pattern) FROM text_cells
    UNION ALL
    SELECT *, 'phone', '\+[0-9]{1,3}[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}-?[0-9]{4}' AS pattern,
        regexp_extract_all(cell, pattern) FROM text_cells
    UNION ALL
    SELECT *, 'ipv4', '[0-9]{1,3}(\.[0-9]{1,3}){3}' AS pattern,
        regexp_extract_all(cell, pattern) FROM text_cells
    UNION ALL
    SELECT *, 'health_id', 'MRN-[0-9]{7}' AS pattern,
        regexp_extract_all(cell, pattern) FROM text_cells
),
checked_cells AS (
    SELECT *, list_transform(hits, lambda hit: CASE detector
        WHEN 'card' THEN list_sum(list_transform(
            regexp_extract_all(hit, '[0-9]'),
            lambda digit, place: CASE WHEN place % 2 = 0 THEN digit::INT
                ELSE digit::INT * 2 % 10 + digit::INT // 5 END)) % 10 = 0
        WHEN 'ipv4' THEN list_max(string_split(hit, '.')::INT[]) <= 255
        ELSE true END) AS accepted
    FROM matched_cells
),
scanned_cells AS (
    SELECT *, coalesce(len(list_filter(accepted, lambda passed: passed)), 0) AS found
    FROM checked_cells
)
