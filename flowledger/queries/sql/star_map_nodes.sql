-- Each node of each map with the arrows that touch it.
-- uses: star_map_arrows, curated_node
SELECT focal_group_id, node_id, coalesce(nullif(name, ''), node_id) AS label, node_shape,
       CASE WHEN node_id = focal_group_id THEN 'focal' WHEN node_shape = 'circle' THEN 'group' ELSE 'standalone' END
           AS node_role,
       sum(if(direction = 'inflow', gbp_volume, 0)) AS gbp_inflow,
       sum(if(direction = 'outflow', gbp_volume, 0)) AS gbp_outflow,
       sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue,
       CASE WHEN node_id = focal_group_id THEN companies END AS company_count
FROM (SELECT *, focal_group_id AS node_id FROM star_map_arrows
      UNION ALL SELECT *, counterpart_id FROM star_map_arrows WHERE counterpart_id <> focal_group_id)
JOIN curated_node USING (node_id)
JOIN (SELECT focal_group_id, count(DISTINCT focal_company_id) AS companies FROM curated_edge GROUP BY ALL)
     USING (focal_group_id)
GROUP BY ALL
