-- Entities, nodes and edges by kind and shape.
-- uses: curated_edge, curated_node
SELECT subject, kind, shape, count(*) AS row_count, count(DISTINCT group_id) AS group_count
FROM (SELECT 'entity' AS subject, entity_kind AS kind, coalesce(node_shape, 'none') AS shape, group_id FROM mart_entity
      UNION ALL SELECT 'node', node_kind, node_shape, group_id FROM curated_node
      UNION ALL SELECT 'edge', direction, if(counterpart_is_group, 'circle', 'diamond'), focal_group_id FROM curated_edge)
GROUP BY ALL
