-- Group-level edges per year.
-- uses: curated_edge
SELECT focal_group_id, counterpart_id, counterpart_is_group, direction, year, source_node_id, target_node_id,
       sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue,
       count(DISTINCT month) AS active_months, count(DISTINCT focal_company_id) AS company_count
FROM curated_edge GROUP BY ALL
