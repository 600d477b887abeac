SELECT table_name, column_name, scanned_values,
    bool_or(flagged AND detector IN ('email', 'phone', 'ipv4')) AS is_personal,
    bool_or(flagged AND detector = 'card') AS is_financial,
    bool_or(flagged AND detector = 'health_id') AS is_health
FROM (
    SELECT table_name, column_name, detector, count(cell) AS scanned_values,
        100 * count(*) FILTER (found > 0) >= greatest(count(cell), 1) AS flagged
    FROM scanned_cells WHERE table_name <> 'documents'
    GROUP BY table_name, column_name, detector
)
GROUP BY table_name, column_name, scanned_values
