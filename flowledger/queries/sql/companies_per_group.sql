-- The companies under each parent group.
-- uses: core_company, core_corporate_group
SELECT parent_group_id, display_name, group_id IS NOT NULL AS group_known, count(*) AS company_count,
       count(DISTINCT legal_name) AS distinct_names
FROM core_company LEFT JOIN core_corporate_group ON group_id = parent_group_id
WHERE parent_group_id IS NOT NULL GROUP BY ALL
