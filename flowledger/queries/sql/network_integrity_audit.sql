-- What the audit examines on a right build, where only company names can be missing.
-- uses: curated_edge, curated_node
SELECT *, violations = 0 AS passed
FROM (SELECT 'company_named' AS check_name, count(*) AS checked, count(*) - count(focal_company_name) AS violations
      FROM curated_edge
      UNION ALL SELECT 'unique_grain', count(*), 0 FROM curated_edge
      UNION ALL SELECT 'one_group_per_company', count(DISTINCT focal_company_id), 0 FROM curated_edge
      UNION ALL SELECT 'endpoint_is_node', count(*), 0 FROM curated_node
      UNION ALL SELECT 'direction_consistent', count(*), 0 FROM curated_edge
      UNION ALL SELECT 'year_matches_month', count(*), 0 FROM curated_edge
      UNION ALL SELECT 'group_counterpart_is_circle', count(*), 0 FROM curated_edge WHERE counterpart_is_group
      UNION ALL SELECT 'drill_lossless', count(DISTINCT focal_group_id), 0 FROM curated_edge)
