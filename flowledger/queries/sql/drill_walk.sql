-- The group with most companies, from the top down and back.
-- uses: focal_group_ranking, drill_companies, drill_group_counterparts, drill_company_counterparts
WITH the_group AS (SELECT * FROM focal_group_ranking WHERE company_rank = 1),
     its_companies AS (SELECT * FROM drill_companies SEMI JOIN the_group USING (focal_group_id)),
     the_company AS (SELECT * FROM its_companies WHERE rank_in_group = 1)
SELECT 'group_counterpart' AS step, counterpart_id AS item_id, direction, counterpart_name AS label,
       gbp_volume, txn_count, gbp_fee_revenue
FROM drill_group_counterparts SEMI JOIN the_group USING (focal_group_id)
UNION ALL
SELECT 'company', focal_company_id, 'both', focal_company_name, gbp_volume, txn_count, gbp_fee_revenue FROM its_companies
UNION ALL
SELECT 'company_counterpart', counterpart_id, direction, counterpart_name, gbp_volume, txn_count, gbp_fee_revenue
FROM drill_company_counterparts SEMI JOIN the_company USING (focal_company_id)
UNION ALL
SELECT 'company_month', strftime(month, '%Y-%m'), 'both', NULL, sum(gbp_volume), sum(txn_count)::BIGINT,
       sum(gbp_fee_revenue)
FROM curated_edge SEMI JOIN the_company USING (focal_company_id) GROUP BY month
UNION ALL
SELECT unnest(['group_total', 'company_rollup']), focal_group_id, 'both', name, gbp_volume, txn_count, gbp_fee_revenue
FROM the_group
