-- The JSON shapes of each attribute against its declared type.
-- uses: exported_attributes
SELECT *, count(DISTINCT nullif(json_kind, 'null')) OVER (PARTITION BY entity_kind, attr_name) > 1 AS is_mixed
FROM (
    SELECT entity_kind, attr_name, coalesce(value_type, '(none)') AS declared_type,
           CASE coalesce(json_type(content), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_kind,
           count(*) AS attribute_count
    FROM exported_attributes GROUP BY ALL)
