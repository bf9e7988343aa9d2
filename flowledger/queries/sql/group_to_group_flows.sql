-- Monthly payments between groups, as each side booked them.
-- uses: curated_edge, curated_node
SELECT source_node_id, s.name AS source_name, target_node_id, t.name AS target_name, month,
       sum(if(direction = 'outflow', gbp_volume, 0)) AS gbp_sent,
       sum(if(direction = 'outflow', txn_count, 0))::BIGINT AS sent_count,
       sum(if(direction = 'inflow', gbp_volume, 0)) AS gbp_received,
       sum(if(direction = 'inflow', txn_count, 0))::BIGINT AS received_count,
       sum(gbp_fee_revenue) AS gbp_fee_revenue, source_node_id = target_node_id AS is_internal
FROM curated_edge JOIN curated_node s ON s.node_id = source_node_id JOIN curated_node t ON t.node_id = target_node_id
WHERE counterpart_is_group GROUP BY ALL
