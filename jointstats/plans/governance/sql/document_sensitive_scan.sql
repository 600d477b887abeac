SELECT source, detector, count(*) AS document_count, count(*) FILTER (found > 0) AS hit_documents,
    sum(found)::BIGINT AS findings
FROM scanned_cells WHERE table_name = 'documents'
GROUP BY source, detector
