WITH members AS (SELECT DISTINCT request_id, template_name, email FROM request_users),
sizes AS (SELECT request_id, count(*) AS units FROM members GROUP BY request_id),
shared AS (
    SELECT n.request_id AS narrow_request_id, w.request_id AS wide_request_id, count(*) AS units
    FROM members n JOIN members w USING (template_name, email)
    GROUP BY n.request_id, w.request_id
)
SELECT narrow_request_id, wide_request_id, n.units AS narrow_units,
    w.units - n.units AS exposed_units
FROM shared
JOIN sizes n ON n.request_id = narrow_request_id
JOIN sizes w ON w.request_id = wide_request_id
WHERE shared.units = n.units AND n.units >= 110 AND w.units - n.units BETWEEN 1 AND 109
