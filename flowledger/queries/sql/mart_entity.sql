-- Groups, companies and usable counterparties as one dimension.
-- uses: core_company, core_corporate_group
SELECT group_id AS entity_id, 'group' AS entity_kind, display_name AS name, group_id, false AS is_standalone,
       'circle' AS node_shape, 'groups.json' AS source
FROM core_corporate_group
UNION ALL
SELECT dc_id, 'company', legal_name, parent_group_id, false, NULL, 'companies.json' FROM core_company
UNION ALL
SELECT p.cp_id, 'counterparty', p.cp_name, coalesce(p.group_id, c.parent_group_id),
       coalesce(p.group_id, c.parent_group_id) IS NULL,
       CASE WHEN coalesce(p.group_id, c.parent_group_id) IS NULL THEN 'diamond' END,
       CASE WHEN p.group_id IS NOT NULL THEN 'counterparty,groups.json'
            WHEN p.dc_id IS NOT NULL THEN 'counterparty,companies.json' ELSE 'counterparty' END
FROM (SELECT * FROM (SELECT DISTINCT * FROM counterparties) QUALIFY count(*) OVER (PARTITION BY cp_id) = 1) p
LEFT JOIN core_company c ON c.dc_id = p.dc_id
WHERE p.cp_id IS NOT NULL AND p.cp_id NOT IN (SELECT group_id FROM core_corporate_group)
