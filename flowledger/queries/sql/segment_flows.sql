-- Monthly totals by commercial tier and risk level.
-- uses: monthly_flows, exported_attributes
WITH risk AS (
    SELECT entity_id AS group_id,
           arg_max_null(content ->> '$', place)
               FILTER (attr_name = 'risk_level' AND json_type(content) IS DISTINCT FROM 'OBJECT') AS plain,
           arg_max_null(content ->> '$.band', place)
               FILTER (attr_name = 'risk_level' AND json_exists(content, '$.band')) AS band
    FROM exported_attributes WHERE entity_kind = 'group' AND is_current GROUP BY ALL)
SELECT coalesce(commercial_tier, '(none)') AS commercial_tier, coalesce(plain, band, '(none)') AS risk_level,
       month, direction, count(DISTINCT focal_group_id) AS group_count,
       sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
FROM monthly_flows JOIN core_corporate_group ON group_id = focal_group_id LEFT JOIN risk USING (group_id)
GROUP BY ALL
