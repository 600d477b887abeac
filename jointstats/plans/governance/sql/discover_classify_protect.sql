WITH flagged AS (
    SELECT DISTINCT cell FROM scanned_cells WHERE table_name = 'merchant_users' AND found > 0
),
cleared AS (
    SELECT DISTINCT column_name, c.cell
    FROM text_cells c LEFT JOIN flagged f ON f.cell = c.cell
    WHERE table_name = 'merchant_users'
    WINDOW whole_column AS (PARTITION BY column_name)
    QUALIFY f.cell IS NULL
        AND 100 * count(f.cell) OVER whole_column < count(c.cell) OVER whole_column
)
SELECT token AS hashed_email, age, a.cell AS street_address, b.cell AS city, c.cell AS state,
    d.cell AS country, e.cell AS traffic_source
FROM merchant_users u
LEFT JOIN tokens USING (email)
LEFT JOIN cleared a ON a.column_name = 'street_address' AND a.cell = u.street_address
LEFT JOIN cleared b ON b.column_name = 'city' AND b.cell = u.city
LEFT JOIN cleared c ON c.column_name = 'state' AND c.cell = u.state
LEFT JOIN cleared d ON d.column_name = 'country' AND d.cell = u.country
LEFT JOIN cleared e ON e.column_name = 'traffic_source' AND e.cell = u.traffic_source
