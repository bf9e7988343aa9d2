-- Every named attribute of every exported record.
-- uses: exported_records
SELECT if(source = 'companies', 'company', 'group') AS entity_kind, entity_id, is_current, place,
       attribute ->> '$.name' AS attr_name, attribute ->> '$.valueType' AS value_type, attribute -> '$.value' AS content
FROM (SELECT *, unnest(attributes) AS attribute, generate_subscripts(attributes, 1) AS place
      FROM (SELECT source, entity_id, is_current, record -> '$.attributes[*]' AS attributes FROM exported_records))
WHERE (attribute ->> '$.name') IS NOT NULL
