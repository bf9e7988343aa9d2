-- Each company's ten largest directed relationships.
-- uses: curated_edge, curated_node
SELECT *,
       row_number() OVER (PARTITION BY focal_company_id ORDER BY round(gbp_volume, 2) DESC, counterpart_id, direction)::INTEGER
           AS flow_rank
FROM (SELECT focal_company_id, counterpart_id, name AS counterpart_name, node_shape, direction,
             sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
      FROM curated_edge JOIN curated_node ON node_id = counterpart_id GROUP BY ALL)
QUALIFY flow_rank <= 10
