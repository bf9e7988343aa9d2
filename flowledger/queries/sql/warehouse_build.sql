-- The edges with both ends named and shaped.
-- uses: curated_edge, curated_node
SELECT source_node_id, s.name AS source_name, s.node_shape AS source_shape,
       target_node_id, t.name AS target_name, t.node_shape AS target_shape,
       focal_group_id, focal_company_id, counterpart_id, direction, month, gbp_volume, txn_count, gbp_fee_revenue
FROM curated_edge JOIN curated_node s ON s.node_id = source_node_id JOIN curated_node t ON t.node_id = target_node_id
