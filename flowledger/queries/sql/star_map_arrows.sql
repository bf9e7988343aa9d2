-- Each group's arrows to its twelve largest counterparts.
-- uses: curated_edge
SELECT focal_group_id, counterpart_id, counterpart_is_group, direction, source_node_id, target_node_id,
       dense_rank() OVER (PARTITION BY focal_group_id ORDER BY round(both_ways, 2) DESC, counterpart_id)::INTEGER
           AS counterpart_rank,
       gbp_volume, txn_count, gbp_fee_revenue
FROM (
    SELECT *, sum(gbp_volume) OVER (PARTITION BY focal_group_id, counterpart_id) AS both_ways
    FROM (SELECT focal_group_id, counterpart_id, counterpart_is_group, direction, source_node_id, target_node_id,
                 sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
          FROM curated_edge GROUP BY ALL))
QUALIFY counterpart_rank <= 12
