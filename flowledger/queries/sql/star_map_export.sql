-- The elements of the most connected group's map.
-- uses: group_connected_ranking, star_map_nodes, star_map_edges, drill_companies
SELECT *
FROM (SELECT focal_group_id, 'node' AS element, node_id AS element_id, label, gbp_inflow + gbp_outflow AS gbp_volume,
             txn_count
      FROM star_map_nodes
      UNION ALL SELECT focal_group_id, direction, counterpart_id, label, gbp_volume, txn_count FROM star_map_edges
      UNION ALL
      SELECT focal_group_id, 'company', focal_company_id, coalesce(nullif(focal_company_name, ''), focal_company_id),
             gbp_volume, txn_count
      FROM drill_companies WHERE rank_in_group <= 5
      UNION ALL
      SELECT focal_group_id, 'more', focal_group_id, '+' || count(*) || ' more', sum(gbp_volume), sum(txn_count)::BIGINT
      FROM drill_companies WHERE rank_in_group > 5 GROUP BY focal_group_id)
WHERE focal_group_id IN (SELECT focal_group_id FROM group_connected_ranking WHERE connected_rank = 1)
