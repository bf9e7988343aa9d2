-- The edges of an undisturbed build, summed per group and month.
-- uses: monthly_flows
SELECT focal_group_id, month, count(*) AS edge_count,
       sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
FROM monthly_flows GROUP BY ALL
