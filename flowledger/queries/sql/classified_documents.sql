-- Every JSON export with its status; only accepted ones have a body.
SELECT source, doc_id, status, CASE WHEN status = 'accepted' THEN body END AS body
FROM (
    SELECT *,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN json_type(body, first_key) <> 'NULL' AND json_type(body, second_key) <> 'NULL' THEN 'accepted'
                ELSE 'missing_keys' END AS status
    FROM (
        SELECT *, (CASE WHEN json_valid(doc_text) THEN doc_text END)::JSON AS body
        FROM (SELECT 'companies' AS source, '$.metadata' AS first_key, '$.records' AS second_key, * FROM company_exports
              UNION ALL SELECT 'groups', '$.export', '$.result', * FROM group_exports
              UNION ALL SELECT 'rates', '$.meta', '$.rates', * FROM rate_exports)))
