SELECT table_name, column_name, detector, count(cell) AS scanned_values,
    count(*) FILTER (found > 0) AS hit_values, sum(found)::BIGINT AS findings
FROM scanned_cells
WHERE table_name IN ('merchant_users', 'provider_users', 'support_notes')
GROUP BY table_name, column_name, detector
