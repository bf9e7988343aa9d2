-- Each export's status and its declared against its actual count.
-- uses: exported_records, exported_points
SELECT *, CASE WHEN status = 'accepted' THEN declared_count IS NOT DISTINCT FROM actual_count END AS count_matches
FROM (
    SELECT source, doc_id, status,
           json_extract_string(body, CASE source WHEN 'companies' THEN '$.metadata.total'
                                                 WHEN 'groups' THEN '$.export.recordCount'
                                                 ELSE '$.meta.rowCount' END)::BIGINT AS declared_count,
           CASE WHEN status = 'accepted' THEN coalesce(elements, 0) END AS actual_count
    FROM classified_documents
    LEFT JOIN (SELECT source, doc_id, count(*) AS elements FROM exported_records GROUP BY ALL
               UNION ALL SELECT 'rates', doc_id, count(*) FROM exported_points GROUP BY ALL) USING (source, doc_id))
