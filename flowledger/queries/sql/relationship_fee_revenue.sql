-- The fee revenue of each relationship.
-- uses: curated_edge, curated_node
SELECT *, CASE WHEN round(gbp_volume, 2) > 0 THEN 10000 * gbp_fee_revenue / gbp_volume END AS fee_bps
FROM (SELECT focal_group_id, counterpart_id, name AS counterpart_name,
             sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue,
             sum(if(direction = 'inflow', gbp_fee_revenue, 0)) AS inflow_fee_revenue,
             sum(if(direction = 'outflow', gbp_fee_revenue, 0)) AS outflow_fee_revenue
      FROM curated_edge JOIN curated_node ON node_id = counterpart_id GROUP BY ALL)
