-- Every node with the edges that start or end at it.
-- uses: curated_edge, curated_node
SELECT node_id, name, node_shape, count(*) AS edge_count, sum(gbp_volume) AS gbp_volume,
       sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
FROM (SELECT *, unnest(list_distinct([source_node_id, target_node_id])) AS node_id FROM curated_edge)
JOIN curated_node USING (node_id) GROUP BY ALL
