-- Every company and group record of the accepted documents, and whether it is the current one.
-- uses: classified_documents
SELECT *,
       entity_id IS NOT NULL
       AND row_number() OVER (PARTITION BY source, entity_id ORDER BY doc_id DESC, record_no DESC) = 1 AS is_current
FROM (
    SELECT *, json_extract_string(record, if(source = 'companies', '$.dcId', '$.groupId')) AS entity_id
    FROM (
        SELECT source, doc_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (SELECT *, if(source = 'companies', body -> '$.records[*]', body -> '$.result.groups[*]') AS records
              FROM classified_documents WHERE source <> 'rates')))
