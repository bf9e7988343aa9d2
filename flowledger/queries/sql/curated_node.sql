-- The entities at either end of a flow.
-- uses: monthly_flows
SELECT entity_id AS node_id, name, entity_kind AS node_kind, node_shape, is_standalone, group_id, source
FROM mart_entity
WHERE node_shape IS NOT NULL
  AND entity_id IN (SELECT focal_group_id FROM monthly_flows UNION SELECT counterpart_id FROM monthly_flows)
