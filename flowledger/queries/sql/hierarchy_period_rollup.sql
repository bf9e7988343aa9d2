-- Totals at every level of the hierarchy for every period.
-- uses: curated_edge
SELECT CASE WHEN focal_company_id IS NOT NULL THEN 'company' WHEN focal_group_id IS NOT NULL THEN 'group'
            ELSE 'network' END AS hierarchy_level,
       coalesce(focal_company_id, focal_group_id, 'all') AS member_id,
       coalesce(strftime(month, '%Y-%m'), year::VARCHAR, 'all') AS period_label,
       sum(if(direction = 'inflow', gbp_volume, 0)) AS gbp_inflow,
       sum(if(direction = 'outflow', gbp_volume, 0)) AS gbp_outflow,
       sum(gbp_volume) AS gbp_volume, sum(txn_count)::BIGINT AS txn_count, sum(gbp_fee_revenue) AS gbp_fee_revenue
FROM curated_edge
GROUP BY ROLLUP (focal_group_id, focal_company_id), ROLLUP (year, month)
HAVING count(*) > 0
