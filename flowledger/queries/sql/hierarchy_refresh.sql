-- The edges of a build from all exports, with the names of their ends.
-- uses: curated_edge, curated_node
SELECT focal_group_id, f.name AS focal_group_name, focal_company_id, focal_company_name, counterpart_id,
       c.name AS counterpart_name, c.node_shape AS counterpart_shape, direction, month,
       gbp_volume, txn_count, gbp_fee_revenue
FROM curated_edge JOIN curated_node f ON f.node_id = focal_group_id JOIN curated_node c ON c.node_id = counterpart_id
