SELECT note_id, detector,
    (length(array_to_string(gaps[:place] || hits[:place], '')) - length(hits[place]) + 1)::INT
        AS start_position,
    length(hits[place])::INT AS match_length
FROM (
    SELECT *, regexp_split_to_array(cell, pattern) AS gaps, generate_subscripts(hits, 1) AS place
    FROM checked_cells WHERE table_name = 'support_notes' AND column_name = 'body'
)
WHERE accepted[place]
